"""Helpers for building small test corpora. All texts, including any credentials in them, are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import frame

SYLLABLES = {
    "en": "the and ing ion er th wh ou ly sh".split(),
    "fr": "le eau é que oi ment aux è ré ç".split(),
    "ru": "на ст ов ни ет ко пр ый ж ю".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "no break space\x1c\x85 ÄÖ İ ſ",
    "😀 漢字\x00 x",
    "12 34",
]


def words(rng: Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    """Generate text with up to twelve words per sentence and a few sentences per line."""
    sentence_lengths = [12] * (n_words // 12) + [n_words % 12]
    sentences = [
        " ".join(words(rng, length, language)).capitalize() + "."
        for length in sentence_lengths
        if length
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def generate_overlapping_texts(
    rng: Random, n_docs: int, sources: Sequence[Sequence[str]], separator: str
) -> list[str]:
    """Generate texts by joining random slices of shared sources, so duplicate spans start and end at arbitrary offsets."""

    def sample_slice() -> Sequence[str]:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, len(source))]

    return [
        separator.join(
            token for _ in range(rng.randint(1, 4)) for token in sample_slice()
        )
        for _ in range(n_docs)
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of the texts in shuffled order, using each text's list index as its `doc_id`."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return frame(spark, Random(0).sample(rows, len(rows)), "doc_id long, text string")


def collect_sorted_by_doc_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def pairs(spans: Sequence[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]
