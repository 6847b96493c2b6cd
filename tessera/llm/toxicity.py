"""Score texts for toxicity with a string-kernel support vector machine.

Two strings are similar when they share three-letter subsequences, and each
subsequence counts less the more letters it skips (Lodhi et al., "Text
Classification using String Kernels", 2002).  So an insult is recognised with
letters inserted, left out or spaced apart, and so are its inflected forms.

Labels name toxic texts, not the words that make them so.  Training therefore
treats a text as a bag of strings (its words), one of which makes it toxic:

1. Words that occur mostly in toxic training texts, and there far more often
   than chance allows, are candidates.  Those that do not always come together
   become the positive examples; words of copies of one toxic text do.
2. Negative examples are words of clean texts.  After a first fit, the clean
   words that score highest are added, and the machine is fitted again.
3. Nystroem landmarks, drawn from both kinds, turn the kernel into a feature
   space of fixed size in which a linear machine is trained.

The kernel is a sum over subsequences, so the trained machine folds into one
table with a weight per subsequence, which is broadcast.  A text scores as its
most toxic word does, and a logistic curve fitted to the training texts turns
that into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import SPACE_SEPARATED, TextSlice, ranges, text_slices, translate, with_text_results
from .staging import staged

#: Labelled texts that the machine learns from, at most; they are drawn by a hash of their id.
MAX_TEXTS = 20_000
MAX_NEGATIVES = 6_000
LANDMARKS = 96
#: Weight of a subsequence for each position that it spans, and the longest span.
DECAY = 0.7
MAX_SPAN = 7

#: Letters as codes 1 to 63, case folded; 0 for anything else.  A non-ASCII letter is known by its last byte.
LETTER = np.zeros(256, dtype=np.uint8)
LETTER[0x61:0x7B] = LETTER[0x41:0x5B] = np.arange(1, 27)
LETTER[0x80:0xC0] = 32 + (np.arange(0x80, 0xC0) & 0x1F)


@dataclass
class Strings:
    """Letter codes of many strings, one after the other."""

    codes: np.ndarray
    owner: np.ndarray
    count: int

    @classmethod
    def of(cls, strings: list[bytes]) -> "Strings":
        return cls(np.frombuffer(b"".join(strings), dtype=np.uint8), np.repeat(np.arange(len(strings)), list(map(len, strings))),
                   len(strings))

    def subsequences(self):
        """For every pair of gaps: the owner, table index and weight of each three-letter subsequence."""
        codes = self.codes.astype(np.int32)
        for last in range(2, MAX_SPAN):
            n = len(codes) - last
            if n <= 0:
                return
            same = np.flatnonzero(self.owner[:n] == self.owner[last:])
            ends = (codes[same] << 12) + codes[same + last]
            for middle in range(1, last):
                yield self.owner[same], ends + (codes[same + middle] << 6), DECAY ** (last - 2)

    def lengths(self) -> np.ndarray:
        """Norm of each string in subsequence space (1 for strings without a subsequence)."""
        total = np.zeros(self.count)
        for owner, _, weight in self.subsequences():
            total += np.bincount(owner, minlength=self.count) * weight**2
        return np.sqrt(np.where(total > 0, total, 1))

    def products(self, table: np.ndarray) -> np.ndarray:
        """Kernel value of each string against the folded ``table``."""
        total = np.zeros(self.count)
        for owner, index, weight in self.subsequences():
            total += np.bincount(owner, table[index], minlength=self.count) * weight
        return total / self.lengths()

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the strings as one weight per subsequence."""
        total, weights = np.zeros(1 << 18), weights / self.lengths()
        for owner, index, weight in self.subsequences():
            total += np.bincount(index, weights[owner], minlength=len(total)) * weight
        return total


def _strings(part: TextSlice) -> tuple[np.ndarray, Strings]:
    """Distinct words of a slice as letter codes, and for each of its texts' words which one it is."""
    spaces = ~translate(part.data, SPACE_SEPARATED)
    # A space between two single characters belongs to a spaced-out word.
    around = np.concatenate([[True, True], spaces, [True, True]])
    lone = ~around[1:-1] & around[:-2] & around[2:]
    joined = spaces & lone[:-2] & lone[2:]
    words = part.runs_of(~spaces | joined)
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    sizes = ends - starts
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    codes, owner = translate(part.data, LETTER)[at], np.repeat(np.arange(len(first)), sizes)
    return np.stack([np.repeat(np.arange(len(part)), words.counts()), number]), Strings(codes[codes > 0], owner[codes > 0], len(first))


@dataclass
class Machine:
    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def text_scores(self, part: TextSlice) -> np.ndarray:
        """Score of the most toxic word of each text; texts without words score as a string without letters."""
        (text, number), strings = _strings(part)
        best = np.full(len(part), self.bias)
        np.maximum.at(best, text, (strings.products(self.table) + self.bias)[number])
        return best

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -40, 40)))


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss and balanced classes, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = cost * np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
    w, keep = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-3)
    for _ in range(rounds):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(np.diag(keep) + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_machine(positive: list[bytes], negative: list[bytes]) -> Machine:
    """Train on strings of letter codes; without positives every string scores -1."""
    if not positive:
        return Machine(np.zeros(1 << 18), -1.0)
    half = LANDMARKS // 2
    marks = positive[:half] + negative[:LANDMARKS - min(half, len(positive))]
    strings, basis = Strings.of(positive + negative), [Strings.of([m]).table(np.ones(1)) for m in marks]
    kernel = np.array([strings.products(t) for t in basis]).T
    own = np.array([Strings.of(marks).products(t) for t in basis])
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    w = _linear_machine(kernel @ root, np.repeat([1.0, -1.0], [len(positive), len(negative)]))
    return Machine(Strings.of(marks).table(root @ w[:-1]), float(w[-1]))


def _telling_words(texts: list[set[int]], words: list[bytes]) -> list[bytes]:
    """The candidates that make texts toxic; ``texts`` holds the candidates of each toxic text.

    Words of copies of one toxic text always come together, so a word counts
    when at most one other is in three quarters of its texts, and when it is not
    rare among such words.  The fewest words, by greedy choice, that occur in
    the remaining texts are added; each must add two texts.
    """
    found = np.array([w for t in texts for w in t], dtype=np.int64)
    offsets = np.cumsum([0, *map(len, texts)])
    order = np.argsort(found, kind="stable")
    holders = np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
    cuts = np.searchsorted(found[order], np.arange(len(words) + 1))
    seen = np.diff(cuts)

    def words_in(some: np.ndarray) -> np.ndarray:
        return found[ranges(offsets[some], offsets[some + 1])[0]]

    def always_near(word: int) -> int:
        """How many words, itself included, are in three quarters of the word's texts."""
        return int((np.unique(words_in(holders[cuts[word]:cuts[word + 1]]), return_counts=True)[1] >= 0.75 * seen[word]).sum())

    alone = np.array([always_near(w) <= 2 for w in range(len(words))], dtype=bool)
    alone &= seen >= 0.2 * np.max(seen[alone], initial=0)
    chosen = [w for w, ok in zip(words, alone, strict=True) if ok]
    left = np.ones(len(texts), dtype=bool)
    left[holders[alone[found[order]]]] = False
    adds = np.bincount(words_in(np.flatnonzero(left)), minlength=len(words))
    while np.max(adds, initial=0) >= 2:
        best = int(adds.argmax())
        chosen.append(words[best])
        gone = holders[cuts[best]:cuts[best + 1]]
        gone = gone[left[gone]]
        left[gone] = False
        adds -= np.bincount(words_in(gone), minlength=len(words))
    return chosen


def _fit_curve(score: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with Platt's smoothed targets."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.stack([score, np.ones(len(score))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(max(w[0], 1e-3)), float(w[1])


def train(texts: DataFrame) -> Machine:
    """Learn from ``texts(text string, toxic boolean)``, a bounded table.

    Copies count as one text, which is toxic when any of them is.
    """
    spark = texts.sparkSession
    texts = staged(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))

    def words_of(batches):
        for batch in batches:
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), dtype=bool)
            for row, part in text_slices(batch.column(0)):
                (text, number), strings = _strings(part)
                pairs = np.unique(text * strings.count + number)
                text, number = pairs // max(strings.count, 1), pairs % max(strings.count, 1)
                in_toxic = toxic[row + text]
                bad = np.bincount(number[in_toxic], minlength=strings.count)
                every = np.bincount(number, minlength=strings.count)
                company = np.zeros(strings.count, dtype=np.uint64)
                np.bitwise_xor.at(company, number[in_toxic], part.span_hashes(part.offsets[:-1], part.offsets[1:])[text[in_toxic]])
                offsets = np.searchsorted(strings.owner, np.arange(strings.count + 1)).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), strings.count, [None, pa.py_buffer(offsets), pa.py_buffer(strings.codes.tobytes())])
                yield pa.RecordBatch.from_arrays([column, pa.array(bad), pa.array(every - bad), pa.array(company.view(np.int64))],
                                                 names=["word", "toxic", "clean", "company"])

    n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return Machine(np.zeros(1 << 18), -1.0, 1.0, 3.0 if n_toxic else -3.0)
    words = staged(texts.select("text", "toxic").mapInArrow(words_of, "word binary, toxic long, clean long, company long")
                   .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_xor("company").alias("company"))
                   .where(F.length("word") >= 3))
    # Likelihood ratio of "toxic texts have this word more often" against chance; about one word passes by accident.
    share, seen = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / seen / share)
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - share))).otherwise(0))
    enough = 2 * np.log(max(words.count(), 1))
    # Of words that are in the same toxic texts, three tell as much as all: they always come together.
    best = Window.partitionBy("company").orderBy(F.desc("ratio"), "word")
    found = (words.where("toxic > clean").withColumn("ratio", ratio).where(F.col("ratio") > float(enough))
             .withColumn("place", F.row_number().over(best)).where("place <= 3")
             .orderBy(F.desc("ratio"), "word").toArrow())
    candidates = [bytes(w) for w in found["word"].to_pylist()]
    shared = spark.sparkContext.broadcast({w: i for i, w in enumerate(candidates)})

    def candidates_in(batches):
        for batch in batches:
            out = []
            for _, part in text_slices(batch.column(0)):
                (text, number), strings = _strings(part)
                cuts = np.searchsorted(strings.owner, np.arange(strings.count + 1))
                codes = strings.codes.tobytes()
                known = np.array([shared.value.get(codes[a:b], -1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], dtype=np.int64)
                own: list[set[int]] = [set() for _ in range(len(part))]
                hit = known[number] >= 0 if len(number) else np.zeros(0, dtype=bool)
                for t, k in zip(text[hit].tolist(), known[number[hit]].tolist(), strict=True):
                    own[t].add(k)
                out += map(list, own)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], names=["found"])

    bags = texts.where("toxic").select("text").mapInArrow(candidates_in, "found array<long>").toArrow()["found"].to_pylist()
    positive = _telling_words([set(b) for b in bags], candidates)
    clean = words.where("clean > 0 and toxic <= clean")
    negative = [bytes(r.word) for r in clean.orderBy(F.xxhash64("word"), "word").limit(MAX_NEGATIVES).collect()]
    machine = fit_machine(positive, negative)

    def hardest(batches):
        for batch in batches:
            own = [w for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(Strings.of(own).products(machine.table))], names=["word", "score"])

    hard = (clean.select("word").mapInArrow(hardest, "word binary, score double")
            .orderBy(F.desc("score"), "word").limit(MAX_NEGATIVES // 2).collect())
    machine = fit_machine(positive, list(dict.fromkeys([*(bytes(r.word) for r in hard), *negative])))

    def score(batches):
        for batch in batches:
            for row, part in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(machine.text_scores(part)), batch.column(1).slice(row, len(part))],
                                                 names=["score", "toxic"])

    scored = texts.select("text", "toxic").mapInArrow(score, "score double, toxic boolean").toArrow()
    machine.slope, machine.offset = _fit_curve(scored["score"].to_numpy(), scored["toxic"].to_numpy())
    return machine


def labelled_texts(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   toxic: str = "toxic", max_texts: int = MAX_TEXTS) -> DataFrame:
    """Texts of at most ``max_texts`` labelled ids, as ``(text, toxic)``.

    Null labels and ids are left out; an id with both labels counts as toxic.
    The drawn ids are few enough to broadcast, so the other texts are not shuffled.
    """
    drawn = (labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg((F.max(F.col(toxic).cast("int")) == 1).alias("_toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_texts))
    texts = docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.join(F.broadcast(drawn), "_id").select("text", F.col("_toxic").alias("toxic"))


def score_toxicity(docs: DataFrame, machine: Machine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity``, the probability that a text is toxic, to every row.

    Whole texts are scored.  Null, empty and letterless texts get the score of
    a text without any suspicious word.  A carried column named ``toxicity`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scan_all():
        return lambda part: [pa.array(shared.value.probability(shared.value.text_scores(part)))]

    return with_text_results(docs, text, StructType([StructField("toxicity", DoubleType())]), scan_all, keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the documents is held out from training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = train(labelled_texts(docs, labels.where(~held_out)))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), machine, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
