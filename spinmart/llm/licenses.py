"""Detect the license of every file across repositories, using only built-in Spark functions.

License notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as
a join on terms. Notices are deduplicated so that each is scored only once. A file that declares no
license inherits it from the nearest ancestor directory containing a license file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.llm.columns import bind, packed, unpack_rows, sanitize_text
from spinmart.llm.license_templates import RIGHTS_RESERVED, built_in_templates
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import Scratch, materialize

MIN_SIMILARITY = 0.5
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-_](?:[a-z0-9-]|\.[0-9])*+)?"
    r"(?:\.(?:txt|md|rst|lesser|lib))?\z"
)
# Keywords that identify a line as part of a legal notice.
_LEGAL_WORDS = (
    "(?i)licen[cs]|copyright|rights reserved|warrant|permission|redistribut|liab(?:le|ility)"
    "|public domain|unencumbered|creative commons|(?:released|distributed) under|gpl|cc[ -]by"
)
# Keyword lines separated by at most this many other lines are merged into one notice.
_GAP_LINES = 4
_SENTENCE_END = r"(?<=\.) (?=[A-Z])"

_MATCH_FIELDS = ("is_grant", "evidence", "license", "similarity")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add license columns to `files` (`repository`, `path`, `text`) and drop `text`.

    Adds or replaces `license`, `similarity`, `origin` ('own' or 'inherited') and `license_path`,
    the file that declares the license. All four are null if no license is found. `templates` has
    the columns `license` and `text`, and may contain multiple rows per license.

    Notices are detected anywhere in the text. If a file, or a directory's license files, have
    several matches, license grants rank above "all rights reserved" notices, then the match with
    the most matching text is chosen. An unmatched license file is `UNRECOGNIZED`, which is
    inherited like any other license. Null text is treated as empty. Rows with a null repository or
    path neither inherit nor propagate a license.
    """
    spark = files.sparkSession
    path = F.regexp_replace(F.regexp_replace("path", "/+", "/"), r"\A\.?/", "")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False))
    notices = _extract_notices(sanitize_text("text"), is_license_file)
    packed_files = packed(
        files,
        repository=F.col("repository"),
        directory=F.regexp_extract(path, r"(?s)\A(.*/)", 1),
        is_license_file=is_license_file,
        notices=notices,
    )
    without_text = packed_files.withColumn("input", F.col("input").dropFields("text"))
    keyed = without_text.withColumn("wording", _digest(F.to_json("notices")))

    with Scratch(spark, "licenses") as scratch:
        scanned = scratch.save(keyed)
        notice_sets = scanned.select("wording", "notices").distinct()
        templates = built_in_templates(spark) if templates is None else templates
        matches = _find_best_matches(notice_sets, templates, min_similarity, scratch)
        with_matches = lookup_join(
            scanned.drop("notices"), scratch.save(matches), ["wording"], "left"
        )
        unrecognized = F.when(F.col("is_license_file"), UNRECOGNIZED)
        declared = scratch.save(
            with_matches.withColumn("license", F.coalesce("license", unrecognized))
        )
        inherited = scratch.save(_find_nearest_license_files(declared, scratch))
        candidates = lookup_join(
            declared, inherited, ["repository", "directory"], "left"
        )
        return materialize(_resolve_licenses(candidates), "licenses")


def _digest(text: Column | str) -> Column:
    return F.unhex(F.md5(text))


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract lines, sentences and blocks with legal keywords, plus a license file's full text."""

    def extract_from_lines(lines: Column) -> Column:
        def build_passages(legal_indices: Column) -> Column:
            def is_boundary(line_index: Column, neighbor: Column) -> Column:
                return F.coalesce(
                    F.abs(line_index - neighbor) > _GAP_LINES + 1, F.lit(True)
                )

            def join_lines(first: Column, last: Column) -> Column:
                return F.array_join(
                    F.transform(F.sequence(first, last), lambda n: lines[n]), "\n"
                )

            starts = F.filter(
                legal_indices, lambda n, i: is_boundary(n, F.get(legal_indices, i - 1))
            )
            ends = F.filter(
                legal_indices, lambda n, i: is_boundary(n, F.get(legal_indices, i + 1))
            )
            legal_lines = F.transform(legal_indices, lambda n: lines[n])
            sentences = F.flatten(
                F.transform(legal_lines, lambda line: F.split(line, _SENTENCE_END))
            )
            legal_sentences = F.filter(
                sentences, lambda sentence: sentence.rlike(_LEGAL_WORDS)
            )
            return F.concat(
                legal_lines, legal_sentences, F.zip_with(starts, ends, join_lines)
            )

        line_indices = F.transform(
            lines, lambda line, n: F.when(line.rlike(_LEGAL_WORDS), n)
        )
        return bind(F.array_compact(line_indices), build_passages)

    full_text = F.array_compact(F.array(F.when(is_license_file, text)))
    return F.array_union(full_text, bind(F.split(text, "\n"), extract_from_lines))


def _extract_terms(text: Column | str) -> Column:
    """Extract unigrams and bigrams, treating 'GPLv3', 'GPL 3.0' and 'the GPL, version 3' alike."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(
        normalized, r"\b(?:the|a|an|v|version)\b|v(?=\d)|(?<=\d)\.0\b", " "
    )

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, n: F.concat(word, F.lit(" "), F.get(words, n + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return bind(
        F.regexp_extract_all(normalized, F.lit(r"\d+\.\d+|[\p{L}\p{N}]+"), 0),
        add_bigrams,
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = texts.select(*keys, F.explode(_extract_terms("text")).alias("term"))
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_template_index(
    templates: DataFrame, scratch: Scratch
) -> tuple[DataFrame, Column]:
    """Return an inverted index (`term`, `idf`, L2-normalized `postings`) and the unseen-term IDF.

    IDF is computed over licenses, so it does not depend on how many templates each license has.
    """
    valid_templates = templates.select("license", "text").dropna().distinct()
    with_ids = valid_templates.withColumn("template", F.xxhash64("license", "text"))
    terms = scratch.save(_term_frequencies(with_ids, "license", "template"))
    n_licenses = terms.select("license").distinct().count()
    idf = F.log1p(n_licenses / F.count_distinct("license"))
    term_idfs = terms.groupBy("term").agg(idf.alias("idf"))
    weighted = terms.join(term_idfs, "term").withColumn(
        "weight", F.col("frequency") * F.col("idf")
    )
    norms = weighted.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    posting = F.struct(
        "license", "template", (F.col("weight") / F.col("norm")).alias("unit")
    )
    by_term = weighted.join(norms, "template").groupBy("term", "idf")
    index = scratch.save(by_term.agg(F.collect_list(posting).alias("postings")))
    return index, F.log1p(F.lit(n_licenses))


def _find_best_matches(
    notice_sets: DataFrame,
    templates: DataFrame,
    min_similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the best template match for each set of notices, omitting sets with no match."""
    index, unknown_idf = _build_template_index(templates, scratch)
    exploded = notice_sets.select("wording", F.explode("notices").alias("text"))
    notices = scratch.save(exploded.withColumn("notice", _digest("text")))
    terms = scratch.save(
        _term_frequencies(notices.select("notice", "text").distinct(), "notice")
    )

    weight = F.col("frequency") * F.coalesce("idf", unknown_idf)
    weighted = lookup_join(terms, index, ["term"], "left").withColumn("weight", weight)
    norms = weighted.groupBy("notice").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    postings = weighted.select("notice", "weight", F.inline("postings"))
    # Round so that floating-point summation order cannot break ties between templates.
    dot_product = F.round(F.sum(F.col("weight") * F.col("unit")), 9).alias("evidence")
    scores = postings.groupBy("notice", "license", "template").agg(dot_product)
    best_scores = scores.groupBy("notice").agg(
        F.max(F.struct("evidence", "license")).alias("best")
    )
    matched = best_scores.join(norms, "notice").select(
        "notice",
        "best.*",
        F.round(F.col("best.evidence") / F.col("norm"), 6).alias("similarity"),
        (F.col("best.license") != RIGHTS_RESERVED).alias("is_grant"),
    )
    matched = scratch.save(matched.filter(F.col("similarity") >= min_similarity))
    by_notice_set = lookup_join(notices.drop("text"), matched, ["notice"]).groupBy(
        "wording"
    )
    return by_notice_set.agg(F.max(F.struct(*_MATCH_FIELDS)).alias("best")).select(
        "wording", "best.*"
    )


def _find_nearest_license_files(declared: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each directory's license (`handed_down`) in that directory or its nearest ancestor."""
    license_info = F.struct(*_MATCH_FIELDS, F.col("input.path").alias("license_path"))
    by_directory = declared.filter("is_license_file").groupBy(
        "repository", F.col("directory").alias("ancestor")
    )
    directory_licenses = scratch.save(
        by_directory.agg(F.max(license_info).alias("grant"))
    )

    def get_ancestor_path(depth: Column) -> Column:
        prefix = F.call_function(
            "substring_index", F.col("directory"), F.lit("/"), depth
        )
        return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")

    directories = scratch.save(
        declared.select("repository", "directory").dropna().distinct()
    )
    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    ancestors = directories.withColumn(
        "ancestor", F.explode(F.transform(depths, get_ancestor_path))
    )
    return (
        lookup_join(ancestors, directory_licenses, ["repository", "ancestor"])
        .groupBy("repository", "directory")
        .agg(F.max_by("grant", F.length("ancestor")).alias("handed_down"))
    )


def _resolve_licenses(candidates: DataFrame) -> DataFrame:
    is_inherited = F.isnull("license") & F.isnotnull("handed_down")
    own_license = F.struct(*_MATCH_FIELDS, F.col("input.path").alias("license_path"))
    resolved = F.when(is_inherited, F.col("handed_down")).when(
        F.isnotnull("license"), own_license
    )
    origin = F.when(is_inherited, "inherited").when(F.isnotnull("license"), "own")
    return unpack_rows(
        candidates,
        license=resolved.license,
        similarity=resolved.similarity,
        origin=origin,
        license_path=resolved.license_path,
    )
