"""Institution name matching. The name is the only identifier, and its spelling varies by sender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlake.functions.names import name_key
from reportlake.operators.graph import connected_components
from reportlake.operators.grouping import attach, with_group_aggregates
from reportlake.operators.star import ranking_fact, replace_markers
from reportlake.storage.scratch import materialize


def _drop_null_names(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("banco").isNotNull())


def find_type_conflicts(landed: DataFrame) -> DataFrame:
    """Find names with multiple entity types and count the fact rows a join on name would add."""
    named = _drop_null_names(landed)
    types = named.groupBy("banco").agg(
        F.array_sort(F.collect_set("tipo_entidad")).alias("types")
    )
    fact_counts = ranking_fact(replace_markers(named)).groupBy("banco").count()
    return (
        types.filter(F.size("types") > 1)
        .join(fact_counts, "banco")
        .select(
            "banco",
            F.col("types").alias("entity_types"),
            F.col("count").alias("fact_rows"),
            (F.col("count") * (F.size("types") - 1)).alias("surplus_rows"),
        )
    )


def find_name_variants(landed: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent spelling with the same ``name_key``."""
    spellings = (
        _drop_null_names(landed).groupBy("banco").agg(F.count("*").alias("n_rows"))
    )
    keyed = spellings.select(
        "banco", name_key(F.col("banco")).alias("name_key"), "n_rows"
    )
    aggregates = {
        "preferred_banco": F.min_by("banco", F.struct(-F.col("n_rows"), "banco")),
        "n_spellings": F.count("*"),
    }
    return with_group_aggregates(keyed, ["name_key"], aggregates)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*(part.cast("binary") for part in parts)), 256))


def _explode_gaps(segments: DataFrame, width: Column) -> DataFrame:
    """Split each ``span`` into gaps (masked ranges) of ``width`` and emit one row per gap.

    A ``piece`` has ``span`` or ``span - 1`` characters. The output ``context`` is a hash of all the
    text outside the gap, and the output ``piece`` is the substring inside it. Two pieces at edit
    distance 1 get the same context for the gap that contains the edit.
    """
    span = F.col("span")
    start = F.col("start")
    piece = F.col("piece")
    gaps = segments.withColumn(
        "start", F.explode(F.sequence(F.lit(0), span - 1, width))
    )
    gap_length = F.least(width, span - start)
    suffix_length = span - start - gap_length
    context_text = F.concat_ws(
        ":", span, F.left(piece, start), F.right(piece, suffix_length)
    )
    return gaps.select(
        "node",
        _digest(F.col("context"), context_text).alias("context"),
        piece.substr(start + 1, F.length(piece) - start - suffix_length).alias("piece"),
        gap_length.alias("span"),
    )


def build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges connecting all ``node`` values whose ``key`` strings are at edit distance 1.

    Uses two-pass blocking instead of pairwise comparison. Each key is treated as both the longer
    and the shorter side of an edit. The first pass masks wide gaps; the second masks single
    characters, only where another key shares the context. A key of n characters therefore produces
    about 2 * sqrt(n) rows instead of 2n. Keys that share a final context are all one edit apart.
    Their count is bounded by the alphabet size, and an edge from each to the minimum node connects
    them.
    """
    length = F.length("key")
    full_keys = keys.select(
        "node",
        F.lit(b"").alias("context"),
        F.col("key").alias("piece"),
        F.explode(F.array(length, length + 1)).alias("span"),
    )
    wide_gaps = _explode_gaps(
        full_keys.filter(F.col("span") > 0), F.ceil(F.sqrt("span")).cast("int")
    )
    candidates = with_group_aggregates(
        wide_gaps, ["context"], {"n_keys": F.count("*")}
    ).filter("n_keys > 1")
    char_gaps = _explode_gaps(candidates, F.lit(1))
    return char_gaps.select(
        "node", F.min("node").over(Window.partitionBy("context")).alias("hub")
    )


def cluster_names(landed: DataFrame) -> DataFrame:
    """Cluster names linked by single-character edits and label each cluster by its minimum name."""
    keyed = (
        _drop_null_names(landed)
        .select("banco")
        .distinct()
        .withColumn("key", name_key(F.col("banco")))
    )
    names = materialize(keyed.withColumn("node", _digest(F.col("key"))), "names")
    components = connected_components(
        build_one_edit_edges(names.select("node", "key").distinct())
    )
    members = attach(names, components, ["node"], "left").select(
        "banco", F.coalesce("component", "node").alias("cluster")
    )
    aggregates = {"cluster_banco": F.min("banco"), "cluster_size": F.count("*")}
    return with_group_aggregates(members, ["cluster"], aggregates).drop("cluster")
