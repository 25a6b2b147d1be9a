"""Filter captured URLs against a blocklist as of their fetch time, using only Spark SQL.

The blocklist is a change log with columns ``pattern``, ``action`` (``block``, ``allow`` or ``remove``),
``effective_at`` and optionally ``expires_at``. A pattern is a domain, which also matches its subdomains,
with an optional path, which also matches its subpaths. An entry is valid until the pattern's next entry
or its own expiry, so a pattern's validity intervals never overlap.

The as-of join runs as an equi-join. Each capture is exploded into its few candidate patterns. Each
pattern's history is bucketed into as many equal periods as it has intervals, so a candidate joins only
to the intervals in its own period, even when both captures and entries are skewed towards one host.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_diff,
    to_date,
    transform,
    trim,
)

from txnsieve.functions.columns import column, get_column_type
from txnsieve.functions.parsing import coerce_to_utc_ntz
from txnsieve.llm.corpus import DOC_KEY_COLUMNS, Corpus, evaluate_once, skew_aware_join
from txnsieve.workspace import materialize

# In ascending priority, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if there is no host."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _extract_host_labels(url: Column) -> Column:
    return split(extract_host(url), r"\.")


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _utc_time_column(df: DataFrame, name: str) -> Column:
    return coerce_to_utc_ntz(column(name), get_column_type(df, name))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to intervals: ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open).

    Times are in UTC. Entries without a host, a parseable timestamp or a known action are ignored. Ties on
    pattern and timestamp are broken by action (``block`` > ``allow`` > ``remove``), then by latest expiry.
    """
    expiry = (
        _utc_time_column(entries, "expires_at")
        if "expires_at" in entries.columns
        else lit(None).cast("timestamp_ntz")
    )
    pattern = col("pattern")
    start = col("valid_from")
    normalized = entries.filter(extract_host(pattern).isNotNull()).select(
        _format_pattern(
            _extract_host_labels(pattern), _extract_path_segments(pattern)
        ).alias("pattern"),
        array_position(lit(list(ACTIONS)), lower(trim("action")))
        .cast("int")
        .alias("strength"),
        _utc_time_column(entries, "effective_at").alias("valid_from"),
        expiry.alias("expiry"),
    )
    changes = (
        normalized.filter(start.isNotNull() & (col("strength") > 0))
        .groupBy("pattern", "valid_from")
        .agg(
            F.max(
                struct("strength", isnull("expiry").alias("is_open"), "expiry")
            ).alias("winner")
        )
        .select("pattern", "valid_from", "winner.*", to_date(start).alias("day"))
    )
    # Find the next change within the day, then across days, so no window partition holds a pattern's full history.
    next_change = lead(start).over(Window.partitionBy("pattern", "day").orderBy(start))
    next_day_change = (
        lead(start).over(Window.partitionBy("pattern").orderBy("day")).alias("later")
    )
    days = (
        changes.groupBy("pattern", "day")
        .agg(F.min(start).alias("valid_from"))
        .select("pattern", "day", next_day_change)
    )
    intervals = changes.join(days, ["pattern", "day"]).select(
        "pattern",
        element_at(lit(list(ACTIONS)), col("strength")).alias("action"),
        "valid_from",
        least(coalesce(next_change, "later"), "expiry").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != "remove") & coalesce(col("valid_to") > start, lit(True))
    )


def _explode_candidate_patterns(captures: DataFrame, patterns: DataFrame) -> DataFrame:
    """Explode each capture into one row per candidate ``pattern``, up to the maximum depths in ``patterns``."""
    depths = patterns.agg(
        *(
            F.max(size(extract(col("pattern"))))
            for extract in (_extract_host_labels, _extract_path_segments)
        )
    ).first()
    max_labels = lit(depths[0] or 1)
    max_segments = lit(depths[1] or 0)

    def generate_candidates(url: Column) -> Column:
        def build_candidate(n_labels: Column, n_segments: Column) -> Column:
            pattern = _format_pattern(
                F.slice(url.labels, -n_labels, n_labels),
                F.slice(url.segments, 1, n_segments),
            )
            return struct(
                n_labels.alias("labels"),
                n_segments.alias("segments"),
                pattern.alias("pattern"),
            )

        label_counts = sequence(lit(1), least(size(url.labels), max_labels))
        segment_counts = sequence(lit(0), least(size(url.segments), max_segments))
        return flatten(
            transform(
                label_counts,
                lambda n: transform(segment_counts, lambda m: build_candidate(n, m)),
            )
        )

    url = col("url")
    url_parts = struct(
        _extract_host_labels(url).alias("labels"),
        _extract_path_segments(url).alias("segments"),
    )
    valid_captures = captures.filter(
        extract_host(url).isNotNull() & col("fetched_at").isNotNull()
    )
    return valid_captures.select(
        *DOC_KEY_COLUMNS,
        "fetched_at",
        inline(evaluate_once(url_parts, generate_candidates)),
    )


def _match_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific rule active at each capture's fetch time, omitting unmatched captures."""
    intervals = materialize(build_validity_intervals(entries), "intervals")
    start = col("valid_from")
    end = col("valid_to")
    fetched_at = col("fetched_at")
    pattern_stats = intervals.groupBy("pattern").agg(
        F.min(start).alias("origin"),
        count("*").alias("periods"),
        (
            timestamp_diff("MICROSECOND", F.min(start), F.max(start)) / count("*") + 1
        ).alias("period_length"),
    )
    pattern_stats = materialize(pattern_stats, "histories")

    def to_period(timestamp: Column) -> Column:
        """Return a timestamp's period index. The last period is unbounded and also receives nulls (open intervals)."""
        elapsed = timestamp_diff("MICROSECOND", col("origin"), timestamp)
        return least(floor(elapsed / col("period_length")), col("periods") - 1)

    periods = explode(sequence(to_period(start), to_period(end))).alias("period")
    by_period = materialize(
        skew_aware_join(intervals, pattern_stats, ["pattern"]).select(
            *intervals.columns, periods
        ),
        "periods",
    )
    candidates = skew_aware_join(
        _explode_candidate_patterns(captures, pattern_stats),
        pattern_stats,
        ["pattern"],
        "inner",
    )
    joined = skew_aware_join(
        candidates.withColumn("period", to_period(fetched_at)),
        by_period,
        ["pattern", "period"],
        "inner",
    )
    active = joined.filter((fetched_at >= start) & (end.isNull() | (fetched_at < end)))
    best_match = F.max(struct("labels", "segments", *intervals.columns)).alias("ruling")
    return (
        active.groupBy(*DOC_KEY_COLUMNS)
        .agg(best_match)
        .select(*DOC_KEY_COLUMNS, "ruling.*")
        .drop("labels", "segments")
    )


def _build_capture_corpus(
    captures: DataFrame, id_column: str, url_column: str, time_column: str
) -> Corpus:
    url = column(url_column).cast("string")
    return Corpus.of(
        captures, id_column, url=url, fetched_at=_utc_time_column(captures, time_column)
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``fetched_at``, ``blocked`` and the matched rule for each capture.

    Among the entries active at fetch time, the longest domain takes precedence, then the longest path.
    Hosts are case-insensitive and paths are case-sensitive; scheme, port, query and fragment are ignored.
    A capture with no matching entry, host or timestamp is not blocked and has a null ``pattern``, ``action``,
    ``valid_from`` and ``valid_to``. URLs may have any length. Rows with null or duplicate ids are evaluated
    independently, other columns are ignored, an empty blocklist blocks nothing, and empty input returns no rows.
    """
    corpus = _build_capture_corpus(captures, id_column, url_column, time_column)
    return corpus.joined(_match_rules(corpus.rows, entries)).select(
        col("doc_id").alias("page_id"),
        "url",
        extract_host(col("url")).alias("host"),
        "fetched_at",
        col("action").eqNullSafe("block").alias("blocked"),
        *("pattern", "action", "valid_from", "valid_to"),
    )


def drop_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Drop the captures that ``flag_blocked_captures`` marks as blocked, leaving all columns unchanged."""
    corpus = _build_capture_corpus(captures, id_column, url_column, time_column)
    return corpus.without(
        _match_rules(corpus.rows, entries).filter(col("action") == "block")
    )
