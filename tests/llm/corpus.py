"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PYTHON_EXEC_PATTERN = re.compile("Python|Pandas|Arrow")

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit zu äu ge pf ber ich tz".split(),
    "es": "ción ña que ado ll rr os ía ue ez".split(),
    "fr": "eau oi é è ç aux ment ou vi ê".split(),
    "ru": "ко ст ра но ви ль то жи да че".split(),
}


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def preserves_conflicting_columns(df: DataFrame, *names: str) -> bool:
    return all(
        row[name] == "mine" for row in df.collect() for name in (*names, "odd.name")
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
