"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from meterhouse.llm.queries import TOKENIZER_FILE
from tests.building import create_dataframe

_SYLLABLES = "ka lo mi nu pe ra si tu vo wé xa yö zu bi do fe".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "É é\xa0ß 漢字 🙂",
    "a\x00b a\x00",
    "x" * 3000,
]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random synthetic words of one to five syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate a line of space-separated synthetic words."""
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    edited_words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited_words[position : position + num_removed] = words(rng, num_added)
    return " ".join(edited_words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_dataframe(spark, "doc_id long, text string", list(rows))


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    """Return the path to a public tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: Iterable[str | None], eos_token_id: int, filename: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
