"""Identity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import find_connected_components
from tillhouse.operators.frames import join_skewed_summary, union_all


def resolve_customer_identities(*customer_dfs: DataFrame) -> DataFrame:
    """Group customers from all inputs into connected components linked by shared emails.

    Email matching ignores surrounding spaces and ASCII case. Each account is linked only to the
    lowest customer ID with the same email, so a placeholder address shared by thousands of
    accounts produces just one edge per account.
    """
    accounts = union_all(customer_dfs)
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    account_emails = accounts.select(
        "customer_id", normalized_email.alias("email")
    ).where("email != ''")
    shared_emails = (
        account_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .where("lowest < highest")
    )
    edges = join_skewed_summary(account_emails, shared_emails, "email").select(
        "customer_id", "lowest"
    )
    return find_connected_components(accounts.select("customer_id").distinct(), edges)
