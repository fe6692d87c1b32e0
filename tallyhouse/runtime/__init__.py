"""What jobs need from their surroundings: a session, shared files and room for intermediates."""
