"""Resolve institutions to their final names through chains of renames and mergers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.operators.grouping import first_per_group
from reportlake.storage.scratch import iterate_until_converged


def _get_direct_successors(changes: DataFrame) -> DataFrame:
    """Build a single-step path for each name from its latest valid change notice."""
    banco = F.col("banco")
    successor = F.col("sucesor")
    valid_changes = changes.filter(
        banco.isNotNull()
        & F.col("effective_on").isNotNull()
        & ~banco.eqNullSafe(successor)
    )
    notice_key = F.struct("effective_on", "change_id")
    return first_per_group(valid_changes, ["banco"], [notice_key.desc()]).select(
        "banco",
        F.coalesce(successor, banco).alias("final_banco"),
        successor.isNotNull().cast("int").alias("hops"),
        successor.isNull().alias("closed"),
        successor.isNull().alias("ended"),
        notice_key.alias("first_notice"),
        notice_key.alias("last_notice"),
    )


def _double_paths(walks: DataFrame) -> DataFrame:
    """Extend each unfinished path with the later path that starts at its current endpoint."""
    next_paths = walks.select(
        F.col("banco").alias("stop"), F.struct(*walks.columns).alias("next")
    )
    # Finished paths join on their own name, which never matches, to avoid skew on common successors.
    join_key = F.when(F.col("ended"), F.col("banco")).otherwise(F.col("final_banco"))
    join_condition = (join_key == F.col("stop")) & (
        F.col("next.first_notice") > F.col("last_notice")
    )
    return walks.join(next_paths, join_condition, "left").select(
        "banco",
        F.coalesce("next.final_banco", "final_banco").alias("final_banco"),
        (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
        F.coalesce("next.closed", "closed").alias("closed"),
        F.coalesce("next.ended", F.lit(True)).alias("ended"),
        "first_notice",
        F.coalesce("next.last_notice", "last_notice").alias("last_notice"),
    )


def resolve_final_names(changes: DataFrame) -> DataFrame:
    """Resolve each discontinued name to the end of its chain of change notices.

    Each notice must be later than the previous one, so reverting to an earlier name ends the chain
    instead of creating a cycle. Paths double in length with each join (pointer jumping), so a chain
    of n notices takes log2(n) joins.
    """
    paths = iterate_until_converged(
        _get_direct_successors(changes),
        _double_paths,
        lambda state: state.filter(~F.col("ended")),
        "successors",
    )
    last_change_on = F.col("last_notice.effective_on").alias("last_change_on")
    return paths.select("banco", "final_banco", "hops", "closed", last_change_on)
