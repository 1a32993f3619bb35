"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.support import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_FUNCTION_WORDS = "the of and to a in".split()


def prose(rng: Random, num_words: int) -> list[str]:
    """Generate random pseudo-words mixed with about 25% English function words."""

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else pseudo_word

    return [generate_word() for _ in range(num_words)]


def paragraph(rng: Random, num_words: int) -> str:
    return " ".join(prose(rng, num_words)).capitalize() + "."


def create_docs_df(spark, texts):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    return create_local_df(spark, "doc_id bigint, text string", enumerate(texts))


def values(spark, texts, column) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    return create_docs_df(spark, texts).select(column).toArrow()[0].to_pylist()


def write_table(data_dir, name: str, df) -> str:
    """Write a DataFrame as a Parquet table in `data_dir` and return that directory's path."""
    pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
