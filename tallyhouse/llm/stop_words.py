"""Common stop words for English, German, Spanish and French."""

from __future__ import annotations

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)

# Articles and forms of "to be": frequent in prose, rare in menus, tables and banners.
ARTICLES_AND_COPULAS = (
    *("a", "an", "the", "is", "are", "was", "be"),
    *("der", "die", "das", "den", "dem", "ein", "eine", "ist"),
    *("el", "la", "los", "las", "un", "una", "es"),
    *("le", "les", "des", "une", "est"),
)
