"""Replace PII with realistic surrogates, consistently across a corpus.

A surrogate is a keyed function of its entity, so all mentions agree without a lookup table. A first
pass finds the distinct entities and regenerates any surrogate that collides with a real entity or
another surrogate. Only those few retried entities are joined back to the documents.
"""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinmart.llm import tables
from spinmart.llm.batches import map_slices, map_texts
from spinmart.llm.columns import packed, unpack_rows, sanitize_text
from spinmart.llm.entities import find_mentions
from spinmart.llm.surrogates import SurrogateGenerator, format_surrogate
from spinmart.operators.frames import union_all
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

# Spark redacts configs with "secret" in their name from its logs.
SECRET_KEY_CONF = "spark.spinmart.surrogates.secret"
DEMO_KEY = "for trials only"

_REWRITE_RESULT_TYPE = (
    "struct<text string, replaced array<struct<kind string, start int, end int>>>"
)
_MAX_ATTEMPTS = 32


def get_secret_key(spark: SparkSession) -> str:
    """Read `SECRET_KEY_CONF`, falling back to a public demo key open to dictionary attacks."""
    if key := spark.conf.get(SECRET_KEY_CONF, None):
        return key
    logger.warning("%s is not set, so surrogates use a public key", SECRET_KEY_CONF)
    return DEMO_KEY


def pseudonymize(
    docs: DataFrame, key: str, text_col: str = "text", spans: str | None = None
) -> DataFrame:
    """Replace the names, addresses, numbers and secrets in `text_col` with surrogates.

    Each entity maps to the same surrogate everywhere, formatted to match each mention. Distinct
    entities get distinct surrogates, and only listed given names can map to a value found in the
    corpus. Nulls and texts without entities are unchanged. `spans` names a column to add or replace
    with the `kind`, `start` and `end` of each surrogate in the output text.
    """
    spark = docs.sparkSession
    surrogates = SurrogateGenerator(key)
    rows = packed(docs, content=F.unhex(F.md5(sanitize_text(text_col))))
    original = F.col("input")[text_col]

    with Scratch(spark, "entities") as scratch:
        entities = map_texts(original, _extract_entities, "array<string>")
        mentions = scratch.save(
            rows.select("content", F.explode(entities).alias("entity"))
        )
        retried = scratch.save(
            _resolve_collisions(
                mentions.select("entity").distinct(), surrogates, scratch
            )
        )
        attempts = F.map_from_entries(F.collect_set(F.struct("entity", "attempt")))
        by_text = lookup_join(mentions, retried, ["entity"]).groupBy("content")
        attempts_by_text = materialize(
            by_text.agg(attempts.alias("attempts")), "redraws"
        )

    result_type = to_arrow_type(DataType.fromDDL(_REWRITE_RESULT_TYPE))
    rewrite = partial(_replace_mentions, surrogates=surrogates, kind=result_type)
    rewritten = lookup_join(rows, attempts_by_text, ["content"], "left").withColumn(
        "new",
        map_slices(sanitize_text(original), rewrite, _REWRITE_RESULT_TYPE, "attempts"),
    )
    results = {text_col: F.coalesce("new.text", original)}
    return unpack_rows(
        rewritten, **results, **({spans: F.col("new.replaced")} if spans else {})
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    entities = [
        sorted({mention.entity for mention in mentions})
        for mentions in find_mentions(texts)
    ]
    return pa.array(entities, pa.list_(pa.string()))


def _generate_surrogates(
    entities: pa.Array, surrogates: SurrogateGenerator, attempt: int
) -> pa.Array:
    return pa.array(
        [surrogates.draw(entity, attempt) for entity in entities.to_pylist()]
    )


def _resolve_collisions(
    entities: DataFrame, surrogates: SurrogateGenerator, scratch: Scratch
) -> DataFrame:
    """Return entities whose initial surrogate collides, with their first collision-free `attempt`.

    If several entities generate the same unused value in one attempt, the smallest entity gets it.
    """
    pending = scratch.save(entities.where(~F.col("entity").startswith("given_name:")))
    reserved = [pending.select(F.col("entity").alias("drawn"))]
    resolved = []
    for attempt in range(_MAX_ATTEMPTS):
        generate = partial(_generate_surrogates, surrogates=surrogates, attempt=attempt)
        surrogate = map_slices("entity", generate, "string").alias("drawn")
        candidates = scratch.save(pending.select("entity", surrogate))
        # Reserved values have a null entity, so they rank ahead of any colliding candidate.
        collisions = union_all(reserved).join(candidates, "drawn", "left_semi")
        window = Window.partitionBy("drawn").orderBy(F.asc_nulls_first("entity"))
        ranked = union_all([candidates, collisions]).withColumn(
            "is_free", F.row_number().over(window) == 1
        )
        ranked = scratch.save(ranked.where(F.isnotnull("entity")))

        reserved.append(ranked.where("is_free").select("drawn"))
        resolved.append(
            ranked.where("is_free").select("entity", F.lit(attempt).alias("attempt"))
        )
        pending = ranked.where("NOT is_free")
        if pending.isEmpty():
            return union_all(resolved).where(F.col("attempt") > 0)
    raise RuntimeError(
        "the corpus holds too many entities of one format to keep them all distinct"
    )


def _replace_mentions(
    texts: pa.Array,
    attempts: pa.Array,
    surrogates: SurrogateGenerator,
    kind: pa.DataType,
) -> pa.Array:
    """Return each rewritten text (null if unchanged) and the spans of its surrogates."""
    results = [(None, [])] * len(texts)
    for row, mentions in enumerate(find_mentions(texts)):
        if not mentions:
            continue
        text, attempt_by_entity = texts[row].as_py(), dict(attempts[row].as_py() or ())
        entities = {mention.entity for mention in mentions}
        surrogate_map = {
            entity: surrogates.draw(entity, attempt_by_entity.get(entity, 0))
            for entity in entities
        }
        parts, spans, cursor, offset = [], [], 0, 0
        for mention in mentions:
            replacement = format_surrogate(
                text[mention.start : mention.end], surrogate_map[mention.entity]
            )
            parts += [text[cursor : mention.start], replacement]
            spans.append(
                (
                    mention.kind,
                    mention.start + offset,
                    mention.start + offset + len(replacement),
                )
            )
            cursor = mention.end
            offset = spans[-1][2] - mention.end
        results[row] = ("".join([*parts, text[cursor:]]), spans)
    return pa.array(results, kind)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized document with the count, kinds and spans of its replacements."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_secret_key(spark), spans="spans").select(
        "doc_id",
        "text",
        (F.size("spans") > 0).alias("has_pii"),
        F.size("spans").cast("bigint").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("spans.kind")), ",").alias("kinds"),
        "spans",
    )
