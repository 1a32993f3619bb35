"""Match URLs against allowlists and blocklists of any size, using only equi-joins.

Each URL is expanded into expressions, each a host suffix followed by a path prefix. These are first
joined to the rules on a four-byte SHA-256 prefix, using a table that can still be broadcast when the
rules themselves are far too large. The few remaining candidates are verified on the full digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.columns import (
    ascii_lower,
    literal_table,
    packed,
    unpack_rows,
    sanitize_text,
)
from spinmart.operators.frames import select_with_pushdown_barrier
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Percent-encoded letters, digits and `-._~`, which are equivalent to their decoded forms (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace each row's `host`, `path`, best-matching `rule` and `verdict`.

    The host is everything between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased.
    The path follows it up to `?` or `#`. Both are '' for a null URL or one without `://`. All rows
    are preserved, including duplicates.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's. A null path matches any path; a rule without a host or verdict is ignored.
    Precedence is longest rule, then longest host, then `BLOCK`. Unmatched URLs get `default`.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = packed(df, host=ascii_lower(host), path=path)

    with Scratch(df.sparkSession, "url-rules") as scratch:
        rule_index_df = scratch.save(_build_rule_index(rules))
        short_hashes_df = scratch.save(rule_index_df.select(_short_hash()).distinct())
        expressions_df = _hash_url_expressions(
            urls_df.select("host", "path"), rule_index_df
        ).select("*", _short_hash())
        candidates_df = lookup_join(expressions_df, short_hashes_df, ["short_hash"])
        matches_df = lookup_join(
            candidates_df, rule_index_df.select("digest", "winner"), ["digest"]
        )
        best_matches_df = matches_df.groupBy("host", "path").agg(
            F.max("winner").alias("winner")
        )
        verdicts_df = materialize(
            best_matches_df.select("host", "path", "winner.*"), "url-verdicts"
        )

    return unpack_rows(
        lookup_join(urls_df, verdicts_df, ["host", "path"], "left"),
        **{name: F.col(name) for name in ("host", "path", "rule")},
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def canonicalize_url(url: Column | str) -> Column:
    """Canonicalize a URL so that obfuscated variants cannot bypass `apply_url_rules`.

    Removes line breaks and tabs, and decodes unreserved characters. Lowercases the host and strips
    its userinfo, port and redundant dots. Resolves empty, `.` and `..` path segments. Nulls and
    strings without `://` are returned unchanged.
    """
    text = F.regexp_replace(F.trim(url), r"[\t\n\r]", "")
    # Browsers treat a backslash before the query string as a slash.
    url_pattern = r"(?s)\A(.*?://)([^/\\?#]*)([^?#]*)(.*)"
    scheme, authority, path, rest = (
        F.regexp_extract(text, url_pattern, n) for n in range(1, 5)
    )
    host = _decode_unreserved(F.regexp_replace(authority, r"(?s)\A.*@|:[0-9]*+\z", ""))
    host = F.array_join(F.array_remove(F.split(host, r"\."), ""), ".")
    canonical = F.concat(
        ascii_lower(F.concat(scheme, host)),
        _normalize_path(_decode_unreserved(path)),
        rest,
    )
    return F.coalesce(F.when(scheme != "", canonical), url)


def _decode_unreserved(text: Column) -> Column:
    escaped = F.regexp_replace(text, f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        directory = F.when(acc.endswith("/"), acc).otherwise(F.concat(acc, F.lit("/")))
        parent = F.regexp_replace(directory, r"/[^/]++/\z", "/")
        child = F.concat(directory, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", directory)
            .otherwise(child)
        )

    return F.aggregate(F.split(path, r"[/\\]"), F.lit("/"), resolve_segment)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256)).alias("digest")


def _short_hash() -> Column:
    return (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10)
        .cast("bigint")
        .alias("short_hash")
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return one row per rule expression: its digest, shape and a struct that sorts by precedence."""
    host = ascii_lower("host")
    path = sanitize_text("path")
    rule = F.concat(host, path)
    shape = F.array(F.size(F.split(host, r"\.")), F.length(path))
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    valid_rules_df = rules.filter((host != "") & F.isnotnull("verdict"))
    return valid_rules_df.groupBy(_digest(rule), shape.alias("shape")).agg(
        F.max(precedence).alias("winner")
    )


def _hash_url_expressions(urls_df: DataFrame, rule_index_df: DataFrame) -> DataFrame:
    """Hash each URL's expressions, generating only the shapes present in the rule index.

    A shape is a (host label count, path length) pair, so even a huge rule list has few of them.
    """
    shapes = sorted(
        shape for (shape,) in rule_index_df.select("shape").distinct().collect()
    )
    all_shapes = F.from_json(F.lit(str(shapes)), "array<array<int>>")
    num_labels = F.col("shape")[0]
    path_length = F.col("shape")[1]
    sized_df = urls_df.withColumns(
        {"labels": F.size(F.split("host", r"\.")), "length": F.length("path")}
    )
    exploded_df = sized_df.withColumn("shape", F.explode(all_shapes))
    valid_df = exploded_df.filter(
        (num_labels <= F.col("labels")) & (path_length <= F.col("length"))
    )
    suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -num_labels)
    return select_with_pushdown_barrier(
        valid_df, "host", "path", _digest(F.concat(suffix, F.left("path", path_length)))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `SITE_RULES` to every page's URL. Pages that match no rule are allowed."""
    pages_df = tables.pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(
        pages_df, literal_table(spark, SITE_RULES, RULE_SCHEMA)
    ).drop("url")
