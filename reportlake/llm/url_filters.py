"""Point-in-time filtering of captured URLs against blocklists and allowlists.

An entry is a host with an optional path. It matches that host, its subdomains, and everything under
that path. Dated list changes are converted to validity intervals. Each capture is exploded into
candidate entries, and an as-of join finds each entry's latest interval that started by the fetch
time. The join sorts captures and intervals into one timeline, split into evenly sized range bands,
so it stays linear and balanced even when one host has most captures and its entry changes daily.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach
from reportlake.operators.ordered import BAND, look_back, with_range_bands
from reportlake.operators.skew import apply_by_group_size
from reportlake.storage.scratch import materialize

# A list change blocks or allows the URLs matching its entry, or removes the entry from the list.
BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

_ENTRY_KEY = ["list_name", "entry"]
_CAPTURE_KEY = ["url", "fetched_at"]
# An optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"


def _split_non_empty(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def _with_labels_and_segments(df: DataFrame, url_col: str) -> DataFrame:
    """Add the lower-case host ``labels`` and path ``segments``. An IP address is one label."""
    host, path = (
        F.regexp_extract(F.lower(url_col), _URL_PATTERN, group) for group in (1, 2)
    )
    labels = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        _split_non_empty(host, r"\.")
    )
    parsed_df = df.withColumns(
        {"labels": labels, "segments": _split_non_empty(path, "/")}
    )
    return parsed_df.filter(F.array_size("labels") > 0)


def _build_entry_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments).alias("entry")


def _forward_fill(
    df: DataFrame,
    order_cols: list[str],
    fill_cols: dict[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Forward-fill values along each entry's timeline, splitting large groups into range bands."""

    def fill_groups(groups_df: DataFrame, is_large: bool) -> DataFrame:
        banded_df = (
            with_range_bands(groups_df, _ENTRY_KEY, order_cols)
            if is_large
            else groups_df
        )
        return look_back(
            banded_df, _ENTRY_KEY, order_cols, lasts=fill_cols, descending=descending
        ).drop(BAND)

    return apply_by_group_size(df, _ENTRY_KEY, fill_groups)


def build_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Build validity intervals from rows of ``list_name``, ``pattern``, ``action`` and ``dated``.

    Returns ``list_name``, the normalised ``entry``, its ``n_labels`` and ``n_segments``, and the
    ``action`` in effect from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open).

    An undated change has a null ``valid_from``, meaning no lower bound. Changes to the same entry
    at the same time are deduplicated with the precedence block > remove > allow. A null list name
    becomes an empty string. Changes without a host or a recognised action are ignored, as are
    extra columns.
    """
    valid_df = changes_df.select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        "pattern",
        F.lower("action").alias("action"),
        F.col("dated").cast("timestamp").alias("valid_from"),
    ).filter(F.col("action").isin(BLOCK, ALLOW, REMOVE))
    action_priority = F.array_position(F.lit([ALLOW, REMOVE, BLOCK]), F.col("action"))
    events_df = (
        _with_labels_and_segments(valid_df, "pattern")
        .groupBy(
            "list_name",
            _build_entry_key(F.col("labels"), F.col("segments")),
            F.array_size("labels").alias("n_labels"),
            F.array_size("segments").alias("n_segments"),
            "valid_from",
        )
        .agg(F.max_by("action", action_priority).alias("action"))
    )
    fill_cols = {"valid_to": F.col("valid_from")}
    events_df = materialize(events_df, "list-changes")
    intervals_df = _forward_fill(events_df, ["valid_from"], fill_cols, descending=True)
    return intervals_df.filter(F.col("action") != REMOVE)


def _find_candidate_entries(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Join each distinct capture to every entry matching its URL, regardless of validity period."""
    max_labels, max_segments = intervals_df.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    n_labels = F.sequence(
        F.lit(1), F.least(F.array_size("labels"), F.lit(max_labels or 1))
    )
    n_segments = F.sequence(
        F.lit(0), F.least(F.array_size("segments"), F.lit(max_segments or 0))
    )
    suffix = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    return (
        _with_labels_and_segments(captures_df.distinct(), "url")
        .withColumn("n_labels", F.explode(n_labels))
        .withColumn("n_segments", F.explode(n_segments))
        .select(
            *_CAPTURE_KEY,
            _build_entry_key(
                suffix, F.slice("segments", F.lit(1), F.col("n_segments"))
            ),
        )
        .transform(attach, intervals_df.select(*_ENTRY_KEY).distinct(), ["entry"])
    )


def _select_effective_entries(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Return each distinct capture's highest-precedence match in effect at fetch time, if any."""
    fetched_at = F.col("fetched_at")
    probes_df = _find_candidate_entries(captures_df, intervals_df).withColumns(
        {"at": fetched_at, "probes": F.lit(True)}
    )
    interval_starts_df = intervals_df.select(
        *_ENTRY_KEY,
        F.col("valid_from").alias("at"),
        F.lit(False).alias("probes"),
        F.struct("n_labels", "n_segments", "action", "valid_from", "valid_to").alias(
            "interval"
        ),
    )
    timeline_df = probes_df.unionByName(interval_starts_df, allowMissingColumns=True)
    # Intervals with a null start sort first; captures with a null fetch time sort last.
    sorts_last = F.col("probes") & F.isnull("at")
    timeline_df = materialize(timeline_df.withColumn("last", sorts_last), "timeline")
    as_of_df = _forward_fill(
        timeline_df, ["last", "at", "probes", "url"], {"latest": F.col("interval")}
    )

    valid_to = F.col("latest.valid_to")
    is_effective = F.col("latest").isNotNull() & (
        valid_to.isNull() | (fetched_at < valid_to)
    )
    precedence = F.struct(
        -F.col("n_labels"), -F.col("n_segments"), "action", "list_name"
    )
    matched_entry = F.struct("action", *_ENTRY_KEY, "valid_from", "valid_to")
    return (
        as_of_df.filter(F.col("probes") & is_effective)
        .select(*_CAPTURE_KEY, *_ENTRY_KEY, "latest.*")
        .groupBy(*_CAPTURE_KEY)
        .agg(F.min_by(matched_entry, precedence).alias("ruling"))
    )


def _with_block_status(captures_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each capture as ``row``, with a ``blocked`` flag and any match as ``ruling``."""
    keyed_df = captures_df.select(
        F.col("url").cast("string").alias("url"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.struct("*").alias("row"),
    )
    intervals_df = materialize(
        build_validity_intervals(changes_df), "validity-intervals"
    )
    joined_df = attach(
        keyed_df,
        _select_effective_entries(keyed_df.select(*_CAPTURE_KEY), intervals_df),
        _CAPTURE_KEY,
        "left",
    )
    return joined_df.withColumn("blocked", F.col("ruling.action").eqNullSafe(BLOCK))


def classify_captures(captures_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Check rows of ``page_id``, ``url`` and ``fetched_at`` against the lists as of fetch time.

    Returns those columns for every row, plus a ``blocked`` flag and the ``action``, ``list_name``,
    ``entry``, ``valid_from`` and ``valid_to`` of the matched entry (null if none was in effect).
    See :func:`build_validity_intervals` for the schema of ``changes_df``.

    Matching ignores case, scheme, user, port, query and fragment. The entry with the longest host
    takes precedence, then the longest path; ties are broken by allow over block, then by list name.
    A capture with a null fetch time uses the final state of the lists. Null, empty and hostless
    URLs are not blocked, and URLs are expanded only to the maximum entry depth. Duplicate rows get
    the same result and extra columns are ignored. An empty ``captures_df`` returns no rows, and an
    empty ``changes_df`` blocks nothing.
    """
    classified_df = _with_block_status(
        captures_df.select("page_id", *_CAPTURE_KEY), changes_df
    )
    return classified_df.select("row.*", "blocked", "ruling.*")


def drop_blocked(captures_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Drop the captures that :func:`classify_captures` marks as blocked, keeping all columns."""
    return (
        _with_block_status(captures_df, changes_df)
        .filter(~F.col("blocked"))
        .select("row.*")
    )
