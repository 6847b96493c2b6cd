"""Score texts by their probability under a subword lattice model.

A word can be spelled by many sequences of vocabulary pieces.  The model sums
over all of them: a forward recursion in log space over the lattice of pieces
gives the word's marginal probability.  The piece inventory is an existing
tokenizer vocabulary, whose scores rank the pieces; Zipf's law turns the ranks
into first probabilities, and two rounds of expectation maximisation fit them
to the distinct words of the training documents.

Words seen in training are pieces of their own: the lattice of such a word has
one more path, the word as a whole.  By absolute discounting this path weighs
the word's count less ``DISCOUNT``, and the mass set free goes to the paths of
vocabulary pieces, so all words share one normalised distribution:

    P(word) = (1 - P(end)) * (max(count - d, 0) + d * distinct * P_lattice(word)) / counted

The text's probability is the product over its words and one end mark.  Words
are runs of characters other than ASCII white space, with A-Z in lower case.

Counts cover every training document.  Frequent words, whose number is
bounded by ``COMMON_WORDS``, are broadcast; rare ones are looked up by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

from .scan import FOLD_CASE, SPACE_SEPARATED, TextSlice, ranges, spans_to_arrow, text_slices, translate
from .staging import staged

DISCOUNT = 0.75
#: A word is common when it makes up at least one in so many training words.
COMMON_WORDS = 1_000_000
FIT_ROUNDS = 2
WORD_START = "▁".encode()

#: Longer words, such as encoded data or text without blanks, are worked through one by one.
LONG_WORD = 512

_LATTICE_BYTES = 1 << 15
_FILTER_BITS = 20


@dataclass
class Pieces:
    """Vocabulary pieces: for each byte length the sorted hashes with their piece numbers, and all log probabilities."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    maybe: np.ndarray  # by the leading bits of a hash: whether any piece has them
    log_p: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece model; single bytes complete it, so any text can be spelled."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    known = dict.fromkeys(model.id_to_piece(i).encode() for i in usable)
    known |= dict.fromkeys(bytes([b]) for b in range(256))
    pieces = list(known)
    weight = 1 / (np.arange(len(pieces)) + 10.0)
    by_length, maybe = {}, np.zeros(1 << _FILTER_BITS, dtype=bool)
    for size in sorted({len(p) for p in pieces}):
        own = np.array([i for i, p in enumerate(pieces) if len(p) == size])
        data = np.frombuffer(b"".join(pieces[i] for i in own), dtype=np.uint8)
        starts = np.arange(len(own)) * size
        hashes = TextSlice(data, np.array([0, len(data)])).span_hashes(starts, starts + size)
        order = np.argsort(hashes)
        by_length[size] = hashes[order], own[order]
        maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Pieces(by_length, maybe, np.log(weight / weight.sum()))


class Lattice:
    """All pieces that match inside the words of a slice."""

    def __init__(self, part: TextSlice, pieces: Pieces):
        self.starts, self.ends = part.offsets[:-1], part.offsets[1:]
        n = len(part.data)
        end_of = np.repeat(self.ends, self.ends - self.starts)
        at = np.arange(n)
        self.sizes = [s for s in pieces.by_length if s <= n and np.any(self.ends - self.starts >= s)]
        self.piece = np.full((len(self.sizes), n), -1, dtype=np.int32)
        for k, size in enumerate(self.sizes):
            hashes, numbers = pieces.by_length[size]
            inside = at[at + size <= end_of]
            found = part.span_hashes(inside, inside + size)
            maybe = pieces.maybe[found >> np.uint64(64 - _FILTER_BITS)]
            inside, found = inside[maybe], found[maybe]
            slot = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            same = hashes[slot] == found
            self.piece[k, inside[same]] = numbers[slot[same]]
        self.weight = np.where(self.piece >= 0, pieces.log_p[self.piece], -np.inf)

    def _by_position(self):
        order = np.argsort(self.starts - self.ends, kind="stable")
        lengths = (self.ends - self.starts)[order]
        for j in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
            yield j, order[: np.searchsorted(-lengths, -j, side="right")]

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word, and of each word's first j bytes at position start + word number + j."""
        base = self.starts + np.arange(len(self.starts))
        total = np.full(len(self.weight[0]) + len(self.starts) if self.sizes else len(self.starts), -np.inf)
        total[base] = 0
        for j, words in self._by_position():
            ways = np.array([total[base[words] + j - s] + self.weight[k, self.starts[words] + j - s]
                             for k, s in enumerate(self.sizes) if s <= j])
            total[base[words] + j] = _log_sum(ways)
        return total[base + self.ends - self.starts], total

    def expected_counts(self, n_pieces: int) -> np.ndarray:
        """How often each piece is used, over all spellings of all words weighted by their probability."""
        word, prefix = self.forward()
        base = self.starts + np.arange(len(self.starts))
        suffix = np.full(len(prefix), -np.inf)
        suffix[base + self.ends - self.starts] = 0
        shares = np.zeros(self.piece.shape)
        for j, words in self._by_position():
            at, ends = self.ends[words] - j, base[words] + (self.ends - self.starts)[words] - j
            ways = []
            for k, s in enumerate(self.sizes):
                if s > j:
                    break
                way = self.weight[k, at] + suffix[ends + s]
                shares[k, at] = np.exp(prefix[ends] + way - word[words])
                ways.append(way)
            suffix[ends] = _log_sum(np.array(ways))
        used = self.piece >= 0
        return np.bincount(self.piece[used], shares[used], minlength=n_pieces)


def _log_sum(ways: np.ndarray) -> np.ndarray:
    top = ways.max(axis=0)
    return top + np.log(np.exp(ways - top).sum(axis=0))


def _long_word(part: TextSlice, word: int, pieces: Pieces) -> float:
    """Log probability of one word of any length.

    A position passes its share on to the ends of the pieces that begin there,
    so only positions within the longest piece are open at a time.
    """
    start, end, longest = int(part.offsets[word]), int(part.offsets[word + 1]), max(pieces.by_length)
    share, log_scale = [1.0] + [0.0] * longest, 0.0
    for a in range(start, end, _LATTICE_BYTES):
        b = min(a + _LATTICE_BYTES, end)
        places, sizes, numbers = [], [], []
        for size, (hashes, own) in pieces.by_length.items():
            at = np.arange(a, min(b, end - size + 1))
            found = part.span_hashes(at, at + size)
            slot = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            same = hashes[slot] == found
            places.append(at[same] - a)
            sizes.append(np.full(same.sum(), size))
            numbers.append(own[slot[same]])
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        weight = np.exp(pieces.log_p[np.concatenate(numbers)[order]])
        share += [0.0] * (b - a)
        for i, size, p in zip(place[order].tolist(), np.concatenate(sizes)[order].tolist(), weight.tolist(), strict=True):
            if share[i] < 1e-100:
                share[i:i + longest + 1] = [x * 1e100 for x in share[i:i + longest + 1]]
                log_scale -= 100 * np.log(10)
            share[i + size] += share[i] * p
        share = share[b - a:]
    return float(np.log(share[0]) + log_scale)


def word_log_p(part: TextSlice, pieces: Pieces) -> np.ndarray:
    """Log probability of every word of a slice, over all its spellings."""
    long = np.diff(part.offsets) > LONG_WORD
    if not long.any():
        return Lattice(part, pieces).forward()[0]
    out = np.empty(len(part))
    at, offsets = ranges(part.offsets[:-1][~long], part.offsets[1:][~long])
    out[~long] = Lattice(TextSlice(part.data[at], offsets.astype(np.int64)), pieces).forward()[0]
    out[long] = [_long_word(part, word, pieces) for word in np.flatnonzero(long)]
    return out


def _stretches(part: TextSlice) -> Iterator[TextSlice]:
    """The words of a slice with long ones cut into stretches, in slices of bounded size."""
    cuts = [np.arange(part.offsets[w], part.offsets[w + 1], LONG_WORD) for w in np.flatnonzero(np.diff(part.offsets) > LONG_WORD)]
    offsets = np.unique(np.concatenate([part.offsets, *cuts]))
    first = 0
    while first < len(offsets) - 1:
        last = max(int(np.searchsorted(offsets, offsets[first] + _LATTICE_BYTES, side="right")) - 1, first + 1)
        yield TextSlice(part.data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _fit(lexicon: DataFrame, pieces: Pieces) -> Pieces:
    """Refit the piece probabilities to the distinct training words; long ones count in stretches."""
    shared, n = lexicon.sparkSession.sparkContext.broadcast(pieces), len(pieces.log_p)

    def count(batches):
        total = np.zeros(n)
        for batch in batches:
            for _, part in text_slices(batch.column(0), _LATTICE_BYTES):
                for stretch in _stretches(part):
                    total += Lattice(stretch, shared.value).expected_counts(n)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "n"])

    rows = (lexicon.where("n > 0").select("spelling").mapInArrow(count, "piece long, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(n, 0.1)
    counts[rows["piece"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=float)
    return Pieces(pieces.by_length, pieces.maybe, np.log(counts / counts.sum()))


def _word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word of ``docs(text, train)`` and its count in training documents."""

    def count(batches):
        for batch in batches:
            found = []
            for row, part in text_slices(batch.column(0)):
                words = part.words(SPACE_SEPARATED)
                train = np.asarray(batch.column(1).slice(row, len(part)).to_numpy(zero_copy_only=False), dtype=np.int64)
                _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = np.bincount(number, np.repeat(train, words.counts()), minlength=len(first)).astype(np.int64)
                found.append(pa.table({"word": spans_to_arrow(translate(part.data, FOLD_CASE), words.starts[first], words.ends[first]),
                                       "hash": words.hashes[first].view(np.int64), "n": n}))
            if found:
                merged = pa.concat_tables(found).group_by(["word", "hash"]).aggregate([("n", "sum")]).combine_chunks()
                yield from merged.rename_columns(["word", "hash", "n"]).to_batches()

    return (docs.select("text", "train").mapInArrow(count, "word binary, hash long, n long")
            .groupBy("word", "hash").agg(F.sum("n").alias("n")))


def text_probabilities(docs: DataFrame, train: Column, vocabulary: str, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Log10 probability of every text, from a model learned on the rows where ``train`` is true.

    Adds to the kept columns: ``n_tokens`` (words and one end mark), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (add-one-half
    unigram model over whole words) and ``score`` (the lattice model).  Null,
    empty and blank texts hold only the end mark.  A null ``train`` counts as
    false.  Without training rows every word is spelled by the vocabulary
    alone.  Carried columns named like a result are replaced.
    """
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in (keep or docs.columns) if c.lower() not in results]
    rows = docs.select(F.struct(*(f"`{c}`" for c in kept)).alias("row"), F.col(f"`{text}`").cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    lexicon = staged(_word_counts(rows).withColumn("spelling", F.concat(F.lit(WORD_START), F.col("word"))).drop("word"))
    counted, distinct = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = rows.where("train").count()
    total, types = counted + ends, distinct + (ends > 0)
    pieces = load_pieces(vocabulary)
    for _ in range(FIT_ROUNDS if distinct else 0):
        pieces = _fit(lexicon, pieces)
    spelled, spark = docs.sparkSession.sparkContext.broadcast(pieces), docs.sparkSession
    end_p = (ends + 0.5) / (total + 1)

    def base_score(n):
        return np.log10((n + 0.5) / (total + 0.5 * (types + 1)))

    def score(batches):
        for batch in batches:
            for row, part in text_slices(batch.column(2), _LATTICE_BYTES):
                log_p = word_log_p(part, spelled.value)
                n = batch.column(1).slice(row, len(part)).to_numpy()
                if counted:
                    seen = np.log(np.maximum(n - DISCOUNT, 1e-300) / counted)
                    log_p = np.logaddexp(seen, log_p + np.log(DISCOUNT * distinct / counted))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), pa.array(n), pa.array((log_p + np.log1p(-end_p)) / np.log(10))],
                    names=["hash", "n", "log_p"])

    scored = staged(lexicon.select("hash", "n", "spelling").mapInArrow(score, "hash long, n long, log_p double"))
    common = scored.where(F.col("n") >= max(counted / COMMON_WORDS, 1)).toArrow()
    order = np.argsort(hashes := common["hash"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast((hashes[order], common["n"].to_numpy()[order], common["log_p"].to_numpy()[order]))

    def add_up(batches):
        hashes, counts, log_p = table.value
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                words = part.words(SPACE_SEPARATED)
                doc = np.repeat(np.arange(len(part)), words.counts())
                slot = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
                hit = hashes[slot] == words.hashes if len(hashes) else np.zeros(len(slot), dtype=bool)
                slot, own = slot[hit], doc[hit]
                n = len(part)
                rare = np.concatenate([[0], np.cumsum(np.bincount(doc[~hit], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), pa.array(words.counts() + 1),
                    pa.array(np.bincount(own, minlength=n).astype(np.int64) + int(ends > 0)),
                    pa.array(np.bincount(own, base_score(counts[slot]), minlength=n) + base_score(ends)),
                    pa.array(np.bincount(own, log_p[slot], minlength=n) + np.log10(end_p)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hashes[~hit].view(np.int64))),
                ], names=["row", "n_tokens", "known", "base", "lattice", "rare"])

    row_type = rows.schema["row"].dataType.simpleString()
    parts = staged(rows.select("row", "text").mapInArrow(
        add_up, f"row {row_type}, n_tokens long, known long, base double, lattice double, rare array<long>")
        .withColumn("id", F.monotonically_increasing_id()))
    looked_up = (parts.select("id", F.explode("rare").alias("hash")).join(scored, "hash").groupBy("id")
                 .agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum("log_p").alias("more_lattice"),
                      F.sum(F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (types + 1)))).alias("more_base")))
    zero = F.lit(0)
    return parts.join(looked_up, "id", "left").select(
        "row.*", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("lattice") + F.coalesce("more_lattice", zero)).alias("score"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one fifth of the documents is held out from training.

    The vocabulary file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_probabilities(docs.withColumn("held_out", held_out), ~held_out, vocabulary, keep=["doc_id", "held_out"])
