"""Market capitalisation rollups and entity resolution for company profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.values import ascii_lower, unpivot_values
from wickline.operators.graph import connected_components, resolve_pointers
from wickline.operators.joins import lookup_join
from wickline.scratch import checkpoint


def market_cap_rollup(profiles: DataFrame) -> DataFrame:
    """Roll up market cap by currency (depth 1), country (2) and industry (3), never summing across currencies."""
    levels = ["currency", "country", "industry"]
    market_cap = F.col("market_capitalization")
    valid_profiles = profiles.filter(market_cap > 0)
    rollup = valid_profiles.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        (3 - F.grouping("country") - F.grouping("industry")).cast("int").alias("depth"),
        F.count("*").alias("companies"),
        F.sum(market_cap).alias("total_cap"),
        F.min(F.struct(-market_cap, "symbol"))["symbol"].alias("largest_symbol"),
    )
    currency_totals = valid_profiles.groupBy("currency").agg(
        F.sum(market_cap).alias("currency_cap")
    )
    share = F.when(F.col("depth") == 1, 1.0).otherwise(
        F.col("total_cap") / F.col("currency_cap")
    )
    return rollup.join(currency_totals, "currency").select(
        "depth",
        *levels,
        "companies",
        "total_cap",
        share.alias("share"),
        "largest_symbol"
    )


def resolve_primary_symbols(profiles: DataFrame) -> DataFrame:
    """Resolve each profile's ticker chain to the company's primary symbol, flagging chains that reach a cycle."""
    ticker = F.col("ticker")
    ticker_refs = (
        profiles.filter((ticker != "") & (ticker != F.col("symbol")))
        .select("symbol", ticker)
        .toDF("node", "target")
    )
    pointers = lookup_join(
        ticker_refs,
        profiles.select(F.col("symbol").alias("target")),
        "target",
        "left_semi",
    )
    paths = resolve_pointers(pointers).withColumnRenamed("node", "symbol")
    has_cycle = F.col("arrived").eqNullSafe(False)
    return profiles.join(paths, "symbol", "left").select(
        "symbol",
        F.when(~has_cycle, F.coalesce("target", "symbol")).alias("main_symbol"),
        F.when(~has_cycle, F.coalesce("hops", F.lit(0)).cast("int")).alias("hops"),
        has_cycle.alias("looped"),
    )


def issuer_groups(profiles: DataFrame) -> DataFrame:
    """Group the symbols that are connected by shared phone numbers or web sites.

    Symbols that share a contact map to the minimum symbol among them (the anchor), which avoids a
    pairwise self-join. Only a profile whose phone and site have different anchors adds an edge.
    """
    contact_key = ["kind", "value"]
    normalised_contacts = {
        name: ascii_lower(F.trim(name)) for name in ("phone", "web_url")
    }
    contacts = profiles.select(
        "symbol", unpivot_values(normalised_contacts).alias(*contact_key)
    ).filter(F.col("value") != "")
    contact_groups = contacts.groupBy(*contact_key).agg(
        F.min("symbol").alias("anchor"), F.count("*").alias("holders")
    )
    shared_contacts = lookup_join(
        contacts, checkpoint(contact_groups.filter("holders > 1")), contact_key
    )
    anchors = checkpoint(
        shared_contacts.groupBy("symbol").agg(
            F.min("anchor").alias("node"), F.max("anchor").alias("other")
        )
    )

    components = connected_components(anchors.filter(F.col("node") != F.col("other")))
    labelled = lookup_join(anchors, components, "node", "left")
    members = labelled.select(
        "symbol", F.coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return profiles.join(
        lookup_join(members, groups, "component"), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("group_symbol", "symbol").alias("group_symbol"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
