"""Small synthetic test corpora and in-memory reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldclock.sources.tables import create_local_dataframe

# Column names the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "tag",
    "key",
    "found",
    "result",
    "size",
    "spans",
    "node",
    "count",
    "clean",
    "features",
    "a.b",
)
SYLLABLES = {
    "aa": "ka lo mi tu pe na".split(),
    "bb": "sch ei ung ör ach zw".split(),
    "cc": "до ра жи ну".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls, empty, long and periodic texts, duplicate rows, ids and texts, and shared passages."""
    passage = generate_text(1, 90)
    base = generate_text(2, 200, "bb")
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "X",
        "one two",
        "ONE  two",
        "a" * 3_000,
        "ab " * 700,
        "é" * 199,
        "é" * 201,
    ]
    texts += [
        generate_text(3, 30_000),
        f"{generate_text(4, 80)} | {generate_text(5, 30)} | {generate_text(4, 80)}",
        base,
        base,
        base.upper(),
    ]
    texts += [edited(base, seed, seed % 7) for seed in range(14)]
    texts += [
        f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed - 500, 30, 'cc')}"
        for seed in range(100, 130)
    ]
    duplicate_text = generate_text(6, 100)
    null_id_text = generate_text(7, 100)
    id_edge_cases = [
        (-5, duplicate_text),
        (-5, duplicate_text),
        (2**62, generate_text(8, 90)),
        (2**62, generate_text(9, 90)),
        (None, null_id_text),
        (900, null_id_text),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        (None, generate_text(10, 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns that operators must ignore and preserve."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.select(
        "*", *(lit("untouched").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def outcome(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` into a multiset of rows, with lists as tuples. Assert the conflicting columns are unchanged."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    rows = df.collect()
    assert all(
        row[name] == "untouched" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return Counter(to_hashable([row[name] for name in columns]) for row in rows)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def positions_to_spans(positions: set[int]) -> tuple:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def sliding_windows(sequence: Sequence, length: int) -> list:
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def covered_positions(starts: Iterable[int], length: int) -> set[int]:
    return {
        position
        for start, stop in positions_to_spans(set(starts))
        for position in range(start, stop - 1 + length)
    }


def reference_byte_dedup(rows: Sequence[tuple], window: int = 400) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(ngram)
        for content in contents
        for ngram in sliding_windows(content, window)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents, strict=True):
        removed_positions = covered_positions(
            (
                i
                for i, ngram in enumerate(sliding_windows(content, window))
                if counts[hash(ngram)] > 1
            ),
            window,
        )
        results.append(
            (
                doc_id,
                positions_to_spans(removed_positions),
                bytes(
                    byte for i, byte in enumerate(content) if i not in removed_positions
                ),
            )
        )
    return results


def reference_repeated_spans(rows: Sequence[tuple], window: int = 51) -> list[tuple]:
    doc_ngrams = [
        sliding_windows(tuple((text or "").encode().split()), window)
        for _, text in rows
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    repeat_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in doc_ngrams
    ]
    return [
        positions_to_spans(covered_positions(starts, window))
        for starts in repeat_starts
    ]


def reference_word_dedup(rows: Sequence[tuple], window: int = 20) -> list[tuple]:
    tokenized = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0d]+", text or "")))
        for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for doc_id, words in sorted(
        tokenized, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        first_occurrences = [
            first_seen.setdefault(ngram, (doc_id, i))
            for i, ngram in enumerate(sliding_windows(words, window))
        ]
        removed_positions = covered_positions(
            (i for i, first in enumerate(first_occurrences) if first != (doc_id, i)),
            window,
        )
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                positions_to_spans(removed_positions),
                deduplicated_text,
            )
        )
    return results


def reference_contamination(
    rows: Sequence[tuple], items: Sequence[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram, results = {}, []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in sliding_windows(words, min(len(words), 10)) if words else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matches = [
            (i, ngram)
            for n in lengths
            for i, ngram in enumerate(sliding_windows(words, n))
            if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            i + offset for i, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]
        } - {None}
        results.append(
            (
                doc_id,
                len(words),
                positions_to_spans(hit_positions),
                len(hit_positions),
                tuple(sorted(item_ids)),
            )
        )
    return results


def reference_shingle_components(
    rows: Sequence[tuple], n_words: int = 5, min_percent: int = 80
) -> list[tuple]:
    tokenized = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, min(n_words, len(words)))) if words else set()
        for words in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and 100 * (n_shared := len(x & y)) >= min_percent * (
            len(x) + len(y) - n_shared
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(ids, map(len, shingle_sets), component_ids, strict=True))
