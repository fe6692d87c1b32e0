"""Identity resolution: find customer records that belong to the same buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lower,
    posexplode,
    regexp_replace,
    trim,
)

from tallyhouse.operators.graph import find_connected_components
from tallyhouse.runtime.scratch import materialize


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group customers linked directly or transitively by a shared tax id, phone or e-mail.

    Customers who share a contact are linked only to the one with the lowest id, so the edge count
    is linear rather than quadratic, even for a contact shared by a third of all customers.
    """
    contacts = _normalise_contacts(customers)
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = contacts.join(materialize(shared_contacts, "contacts"), ["kind", "contact"])
    components = find_connected_components(customers.selectExpr("id as node"), edges)
    return components.withColumnRenamed("node", "customer_id")


def _normalise_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per customer and non-empty normalised contact.

    Tax ids and phone numbers keep only their digits; e-mail addresses are trimmed and lowercased.
    """
    normalised = array(
        regexp_replace("tax_id", "[^0-9]+", ""),
        regexp_replace("phone", "[^0-9]+", ""),
        lower(trim("email")),
    )
    contacts = posexplode(normalised).alias("kind", "contact")
    return customers.select(col("id").alias("a"), contacts).where("contact != ''")
