"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï cödé 🎓 İß ﬁ\x85x",
    "\x00 nul\r\nline \n\n",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor band before block blocks chunk component count digest failed_rules first ids index item_id kept n n_words
    node nominated path row score spans start text_hash toxic value words _lookup_doc_id
""".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = random_words(rng, n_inserted)
    return words


def with_ids(texts) -> list[tuple]:
    return list(enumerate(texts))


def make_corpus(spark, rows, partitions: int = 3):
    """Build a DataFrame from (id, text) rows, with extra columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return docs.selectExpr(
        "*",
        "'web' AS source",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def tally(df, *columns) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
