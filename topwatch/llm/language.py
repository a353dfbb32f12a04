"""Language identification by interpolated Kneser-Ney character models.

Every language has a model of its own over runs of up to five characters (letters in lower case; anything
else is one space). A text gets the language whose model needs the fewest nats per character. The models
of a few languages are kept together in one sorted array of hashes per length of run, with a column for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topwatch.llm.text import mix, slices

ORDER = 5
#: Characters that a language is learned from, about; whole texts are drawn by hash until they are reached.
CHARACTERS = 2_000_000
#: With more languages than this each is learned from less, so that the model's size stays bounded.
FULLY_LEARNED = 8
#: Languages that share a table. A run takes room for all of them, even if only one has it.
TOGETHER = 4
#: Snippets a language, and their length, on which confidence is calibrated.
SNIPPETS, SNIPPET_LENGTH = 1000, 40
UNKNOWN = "und"

_FACTOR = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)
_AT_ONCE = 1 << 20


class _Alphabet:
    """Number of each code point: 0 for all but letters, which count in lower case. Filled as they occur."""

    def __init__(self) -> None:
        self.number = np.zeros(0x110000, dtype=np.uint32)
        self.known = np.zeros(0x110000, dtype=bool)

    def read(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        seen = np.zeros(0x110000, dtype=bool)
        seen[points] = True
        for point in np.flatnonzero(seen & ~self.known).tolist():
            letter = chr(point)
            self.number[point] = ord(letter.lower()[0]) if letter.isalpha() else 0
        self.known |= seen
        return self.number[points]


_alphabet = _Alphabet()


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and single spaces of all rows, each one's place in its row, and where rows begin."""
    rows = texts.fill_null("").to_pylist()
    raw = _alphabet.read("\n".join(rows) + "\n")
    ends = np.cumsum([len(row) + 1 for row in rows])
    keep = raw > 0
    keep[1:] |= raw[:-1] > 0  # the first space after a letter
    starts = np.concatenate([[0], np.cumsum(keep)[ends - 1]])
    return raw[keep], np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts)), starts


def _runs(letters: np.ndarray, place: np.ndarray, n: int, at: np.ndarray | slice = slice(None), back: int = 0) -> np.ndarray:
    """Hash of the `n` characters that end `back` before each position; before a row's start stand spaces."""
    index = np.arange(len(letters))[at]
    total = np.full(len(index), n, dtype=np.uint64)
    for k in range(n):
        far = k + back
        here = np.where(place[at] >= far, letters[index - far], 0).astype(np.uint64)
        total += (here + np.uint64(1)) * _FACTOR[k]
    return mix(total)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most=_AT_ONCE):
            letters, place, starts = _letters(part.column("text"))
            names, of = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            of = np.repeat(of, np.diff(starts))
            for n in range(1, ORDER + 1):
                run, prefix, suffix = _runs(letters, place, n), _runs(letters, place, n - 1, back=1), _runs(letters, place, n - 1)
                for i, name in enumerate(names.tolist()):
                    own = np.flatnonzero(of == i)
                    kinds, at, count = np.unique(run[own], return_index=True, return_counts=True)
                    columns = [x.view(np.int64) for x in (kinds, prefix[own[at]], suffix[own[at]])]
                    yield pa.record_batch(
                        [pa.array([name] * len(kinds), pa.string()), pa.array([n] * len(kinds), pa.int32()), *map(pa.array, columns), pa.array(count)],
                        names=["lang", "n", "run", "prefix", "suffix", "times"],
                    )


def _kneser_ney(table: pa.Table) -> pa.Table:
    """Probability of each run's last character after the others, and the weight that each run leaves to shorter ones."""
    table = table.sort_by([("n", "ascending"), ("run", "ascending")])
    n = table["n"].to_numpy()
    run, prefix, suffix, times = (table[c].to_numpy() for c in ("run", "prefix", "suffix", "times"))
    chance, left = np.zeros(len(run)), np.ones(len(run))
    for k in range(1, ORDER + 1):
        own = np.flatnonzero(n == k)
        count = times[own]
        if k < ORDER:  # in how many longer runs it ends, not how often it occurs
            endings, number = np.unique(suffix[n == k + 1], return_counts=True)
            count = number[np.searchsorted(endings, run[own])]
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, at = np.unique(prefix[own], return_inverse=True)
        total, kinds = np.bincount(at, weights=count), np.bincount(at)
        rest = discount * kinds / total
        if k == 1:
            shorter = np.full(len(own), 1 / (len(own) + 1))
        else:
            before = np.flatnonzero(n == k - 1)
            shorter = chance[before[np.searchsorted(run[before], suffix[own])]]
            place = np.minimum(np.searchsorted(run[before], contexts), len(before) - 1)
            known = run[before[place]] == contexts  # all but the spaces before a text
            left[before[place[known]]] = rest[known]
        chance[own] = (count - discount) / total[at] + rest[at] * shorter
    return pa.table({"lang": table["lang"], "n": n, "run": run, "prefix": prefix, "suffix": suffix, "chance": chance, "rest": left})


def _find(sorted_: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each value, or -1."""
    if not len(sorted_):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_, wanted), len(sorted_) - 1)
    return np.where(sorted_[at] == wanted, at, -1)


@dataclass
class _LanguageTable:
    """For each length of run: sorted hashes, and log probabilities and log rests by language."""

    runs: list[np.ndarray]
    chance: list[np.ndarray]
    rest: list[np.ndarray]
    unseen: np.ndarray

    def entropy(self, letters: np.ndarray, place: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Nats per character by row and language."""
        total = np.zeros((len(letters), len(self.unseen)), dtype=np.float32)
        open_ = np.arange(len(letters))
        for n in range(ORDER, 0, -1):
            at = _find(self.runs[n - 1], _runs(letters, place, n, open_))
            total[open_[at >= 0]] += self.chance[n - 1][at[at >= 0]]
            open_ = open_[at < 0]
            if n > 1:
                context = _find(self.runs[n - 2], _runs(letters, place, n - 1, open_, back=1))
                total[open_[context >= 0]] += self.rest[n - 2][context[context >= 0]]
        total[open_] += self.unseen
        sums = np.concatenate([np.zeros((1, len(self.unseen))), np.cumsum(total, axis=0, dtype=np.float64)])
        return -(sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)[:, None]


@dataclass
class LanguageModel:
    """Names of all languages, in order, and their tables."""

    languages: list[str]
    tables: list[_LanguageTable]
    sharpness: float = 1.0
    least_score: float = 0.0

    def entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character by row and language, and the number of characters."""
        letters, place, starts = _letters(texts)
        return np.hstack([table.entropy(letters, place, starts) for table in self.tables]), np.diff(starts)

    def scores(self, entropy: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Probability of each language, given how much better its model is over the text's length."""
        gap = (entropy - entropy.min(axis=1, keepdims=True)) * size[:, None] * self.sharpness
        chance = np.exp(-np.minimum(gap, 700))
        return chance / chance.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        names, best, sure = np.array([*self.languages, UNKNOWN], dtype=object), [], []
        for part in slices(pa.record_batch([texts], names=["text"]), most=_AT_ONCE):
            if self.languages:
                entropy, size = self.entropy(part.column(0))
                best.append(np.where(size > 0, entropy.argmin(axis=1), len(self.languages)))
                sure.append(np.where(size > 0, self.scores(entropy, size).max(axis=1), 0.0))
            else:
                best.append(np.zeros(part.num_rows, dtype=np.int64))
                sure.append(np.zeros(part.num_rows))
        best, sure = (np.concatenate(x) if x else np.zeros(0, dtype=kind) for x, kind in ((best, np.int64), (sure, np.float64)))
        columns = [pa.array(names[best], pa.string()), pa.array(sure), pa.array(sure >= max(self.least_score, 1e-12))]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "accepted"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learns every language in `lang` from `text` of `docs`; rows without either are left out.

    What tasks and the driver hold is one row and one share of a bounded model for each language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    size = known.groupBy("lang").agg(F.sum(F.length("text")).alias("characters"), F.count("*").alias("texts"))
    share = F.least(F.lit(1.0), FULLY_LEARNED / F.greatest(F.size("all"), F.lit(1))).alias("share")
    size = F.broadcast(size.agg(F.collect_list(F.struct("*")).alias("all")).select(share, F.inline("all")))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sized = known.join(size, "lang")
    counts = (
        sized.where(drawn * F.col("characters") < CHARACTERS * F.col("share"))
        .select("lang", "text")
        .mapInArrow(_count_runs, "lang string, n int, run long, prefix long, suffix long, times long")
        .groupBy("lang", "n", "run", "prefix", "suffix")
        .agg(F.sum("times").alias("times"))
    )
    learned = counts.groupBy("lang").applyInArrow(_kneser_ney, "lang string, n int, run long, prefix long, suffix long, chance double, rest double")
    model = _assembled(learned.toArrow())
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SNIPPET_LENGTH, F.lit(1))).cast("int") + 1
    snippet = F.substring(F.col("text"), start, F.lit(SNIPPET_LENGTH)).alias("text")
    tried = sized.where((1 - drawn) * F.col("texts") < SNIPPETS * F.col("share")).select("lang", snippet).toArrow()
    return _calibrated(model, tried)


def _assembled(learned: pa.Table) -> LanguageModel:
    learned = learned.sort_by("lang")
    names, first = np.unique(learned["lang"].to_numpy().astype(str), return_index=True)
    ends = [*first[TOGETHER::TOGETHER].tolist(), learned.num_rows]
    tables = [_language_table(learned.slice(a, b - a)) for a, b in zip(first[::TOGETHER].tolist(), ends)]
    return LanguageModel(names.tolist(), tables)


def _language_table(learned: pa.Table) -> _LanguageTable:
    names, of = np.unique(learned["lang"].to_numpy().astype(str), return_inverse=True)
    n = learned["n"].to_numpy()
    run, prefix, suffix = (learned[c].to_numpy().view(np.uint64) for c in ("run", "prefix", "suffix"))
    chance, rest = learned["chance"].to_numpy(), learned["rest"].to_numpy()
    letters = np.bincount(of[n == 1], minlength=len(names))
    made = _LanguageTable([], [], [], -np.log(letters + 1.0).astype(np.float32) - 3)
    for k in range(1, ORDER + 1):
        own = np.flatnonzero(n == k)
        kinds, first, at = np.unique(run[own], return_index=True, return_inverse=True)
        table, left = np.zeros((len(kinds), len(names))), np.zeros((len(kinds), len(names)))
        if k == 1:
            table += made.unseen
        else:  # what a language has not seen follows from shorter runs
            shorter, context = _find(made.runs[-1], suffix[own][first]), _find(made.runs[-1], prefix[own][first])
            table += made.chance[-1][shorter] + np.where(context[:, None] >= 0, made.rest[-1][context], 0)
        table[at, of[own]], left[at, of[own]] = np.log(chance[own]), np.log(rest[own])
        made.runs.append(kinds)
        made.chance.append(table.astype(np.float32))
        made.rest.append(left.astype(np.float32))
    return made


def _calibrated(model: LanguageModel, tried: pa.Table) -> LanguageModel:
    """Sets how sharply a lead counts so that scores are right as often as they say, and the least accepted score.

    Of accepted snippets 99 % are right.
    """
    if not tried.num_rows or len(model.languages) < 2:
        return model
    entropy, size = model.entropy(tried["text"].combine_chunks())
    truth = np.searchsorted(np.array(model.languages, dtype=object), tried["lang"].to_numpy())
    some = size > 0
    entropy, size, truth = entropy[some], size[some], truth[some]
    if not len(size):
        return model

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.scores(entropy, size)[np.arange(len(truth)), truth], 1e-12)).mean()

    model.sharpness = min(np.geomspace(0.02, 2, 40).tolist(), key=loss)
    score, right = model.scores(entropy, size).max(axis=1), entropy.argmin(axis=1) == truth
    order = np.argsort(-score)
    enough = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(order) + 1))
    model.least_score = min(float(score[order[enough[-1]]]), 0.9) if len(enough) else 1.0
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> Column:
    """A column `lang`, `score`, `accepted` for `text` of `docs`.

    Null texts and texts without a letter are `und` with score 0. Others get the best language, and
    `accepted` is false if the calibrated score is too low to rely on it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: shared.value.predict(texts), "struct<lang string, score double, accepted boolean>")(F.col("text"))
