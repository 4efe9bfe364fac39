"""Peer benchmarks by institution type, and competitor analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.functions.measures import percent, ratio
from reportlake.operators.figures import MARKET_MONTH_KEYS, filter_active
from reportlake.operators.grouping import attach, top_per_group, with_group_aggregates
from reportlake.operators.ordered import with_rank
from reportlake.operators.skew import shuffle_partitions
from reportlake.storage.scratch import materialize

_PEER_GROUP_KEY = ("period_month", "tipo_entidad", "tipoproducto")
_PRODUCT_YEAR_KEY = ("tipoproducto", "period_year")


def compute_peer_benchmarks(figures: DataFrame) -> DataFrame:
    """Compute the exact peer group median and the percentile rank for each positive balance.

    A peer group covers one product, month and institution type across all markets, so groups are
    few and very large. Both statistics are derived from ranks, so no task needs an entire group.
    """
    columns = [
        "tipoproducto",
        "market_id",
        "banco",
        "period_month",
        "tipo_entidad",
        "monto",
    ]
    balances = (
        filter_active(figures)
        .filter(F.col("tipo_entidad").isNotNull())
        .select(*columns)
    )
    peers = materialize(balances, "peers")
    peer_counts = materialize(
        peers.groupBy(*_PEER_GROUP_KEY).agg(F.count("*").alias("n_peers")), "peers"
    )
    ranked = materialize(
        attach(
            with_rank(peers, _PEER_GROUP_KEY, "monto", "rank"),
            peer_counts,
            _PEER_GROUP_KEY,
        ),
        "ranks",
    )

    balance = F.col("monto")
    n_peers = F.col("n_peers")
    n_above = F.col("rank") - 1
    upper_median = F.min(F.when(2 * n_above < n_peers, balance))
    lower_median = F.min(F.when(2 * n_above <= n_peers, balance))
    median = ((upper_median + lower_median) / 2).cast("double").alias("peer_median")
    medians = materialize(ranked.groupBy(*_PEER_GROUP_KEY).agg(median), "medians")
    percentile = percent(n_peers - n_above, n_peers).alias("peer_percentile")
    return attach(ranked, medians, _PEER_GROUP_KEY).select(
        *columns, "n_peers", "peer_median", percentile
    )


def find_top_competitors(figures: DataFrame) -> DataFrame:
    """Compare each positive balance with that of the largest competitor in its market.

    Also adds each institution's market count and its competitor count summed over those markets.
    The top competitor is the market leader, or the runner-up for the leader itself. Competitors are
    counted without a pairwise self-join, so the cost stays linear in market size.
    """
    columns = ["tipoproducto", "market_id", "banco", "period_month", "monto"]
    balances = materialize(filter_active(figures).select(*columns), "balances")
    leaders = top_per_group(balances, MARKET_MONTH_KEYS, [F.desc("monto"), "banco"], 2)
    top_two = leaders.groupBy(*MARKET_MONTH_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("place", "banco", "monto"))).alias(
            "podium"
        )
    )
    competitor_counts = balances.groupBy(*MARKET_MONTH_KEYS).agg(
        (F.count("*") - 1).alias("n_rivals")
    )
    top_competitor = F.get(
        "podium", (F.col("banco") == F.col("podium")[0].banco).cast("int")
    )
    comparisons = attach(
        balances,
        top_two.join(competitor_counts, list(MARKET_MONTH_KEYS)),
        MARKET_MONTH_KEYS,
    ).select(
        *columns,
        "n_rivals",
        top_competitor.banco.alias("leading_rival"),
        ratio(F.col("monto"), top_competitor.monto).alias("relative_share"),
    )
    aggregates = {"n_markets": F.count("*"), "rival_encounters": F.sum("n_rivals")}
    institution_keys = ["banco", "period_month", "tipoproducto"]
    return with_group_aggregates(
        materialize(comparisons, "rivals"), institution_keys, aggregates
    )


def compute_competitor_overlap(figures: DataFrame, tile_size: int = 128) -> DataFrame:
    """Compute shared markets and Jaccard overlap for each competitor pair, per product and year.

    Large markets produce many pairs, which skews the self-join. Each market's institutions are
    hashed into tiles of about ``tile_size``, and each pair of tiles gets its own join key, which
    distributes the market across the cluster. A typical market fits in one tile and is not
    replicated. The output is still quadratic in market size; :func:`find_top_competitors` is the
    linear alternative.
    """
    market_year_keys = ["market_id", *_PRODUCT_YEAR_KEY]
    balances = filter_active(figures).withColumn("period_year", F.year("period_month"))
    presence = materialize(
        balances.select(*market_year_keys, "banco").distinct(), "presence"
    )
    market_counts = presence.groupBy("banco", *_PRODUCT_YEAR_KEY).agg(
        F.count("*").alias("n_markets")
    )
    tile_counts = presence.groupBy(*market_year_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    participants = attach(
        attach(presence, market_counts, ["banco", *_PRODUCT_YEAR_KEY]),
        tile_counts,
        market_year_keys,
    )

    own_tile = F.pmod(F.xxhash64("banco"), F.col("n_tiles"))
    other_tile = F.col("other_tile")
    replicated = participants.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    join_keys = [*market_year_keys, "tile_a", "tile_b"]

    def build_join_side(suffix: str, tile_a: Column, tile_b: Column) -> DataFrame:
        keyed = replicated.select(
            *market_year_keys,
            tile_a.alias("tile_a"),
            tile_b.alias("tile_b"),
            F.col("banco").alias(f"banco_{suffix}"),
            F.col("n_markets").alias(f"n_markets_{suffix}"),
        )
        # The join's input is small but its output is large, so stop AQE from coalescing partitions.
        return keyed.repartition(shuffle_partitions(keyed), *join_keys)

    pairs = build_join_side("a", own_tile, other_tile).join(
        build_join_side("b", other_tile, own_tile), join_keys
    )
    intersection_size = F.count("*")
    union_size = F.max(F.col("n_markets_a") + F.col("n_markets_b")) - intersection_size
    return (
        pairs.filter(F.col("banco_a") < F.col("banco_b"))
        .groupBy(*_PRODUCT_YEAR_KEY, "banco_a", "banco_b")
        .agg(
            intersection_size.alias("shared_markets"),
            ratio(intersection_size, union_size).alias("overlap_ratio"),
        )
    )
