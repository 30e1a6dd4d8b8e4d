"""Scores texts by a word model learned from a corpus, by deleted interpolation.

A word's probability mixes three maximum-likelihood estimates: its share after the word
before it, its share of all words, and an equal share for every word.  How much each
counts depends on how often the word before was seen, in buckets that double in size.
The weights come from texts set aside: the rest is counted, and expectation-maximisation
finds the mixture under which the texts set aside are likeliest.  The final estimates
count those texts as well.

Counts grow with the corpus, so no task holds them all.  Texts are packed into slices of
half a million words.  A slice asks for the counts of its own words and pairs, each once:
it sends them, with the counts it has itself, to blocks that each add up a share of all
words and pairs, and every block answers each slice.  A word that stands everywhere is one
entry of each slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_text_table, scratch_folder, small_batches
from marquee.llm.words import utf8
from marquee.sources.storage import ensure_checkpoint_dir

SLICE_WORDS = 1 << 19
BLOCK_WORDS = 1 << 20
BATCH_BYTES = 1 << 21  # that a task hands back at once, unless a single row is larger
SCORED, COUNTED, SET_ASIDE = 0, 1, 2  # what a text is for
_END = b""  # follows the last word of a text, and so stands before the next one
_BUCKETS = 64
_STEPS = 4  # per doubling, to which ratios of estimates are rounded while weights are learned
_NEVER = -1000
_ROUNDS = 100
_REMEMBERED = 100_000  # words whose hashes a task keeps at hand


def _pack(values: np.ndarray) -> bytes:
    """Numbers by their first bytes, then their second and so on, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type | np.dtype = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes as the largest needs, whose number comes first."""
    kind = np.min_scalar_type(counts.max(initial=0))
    return bytes([kind.itemsize]) + _pack(counts.astype(kind))


def _unpack_counts(packed: bytes) -> np.ndarray:
    return _unpack(packed[1:], np.dtype(f"u{packed[0]}"))


def _in_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """The table's rows in small batches.  Executors keep memory of the size of the largest
    batch outside their heap."""
    return table.to_batches(max_chunksize=max(1, len(table) * BATCH_BYTES // max(1, table.nbytes)))


class _WordHashes(dict):
    """Even 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word) & ~1
        return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts for one purpose: their ids and lengths, the distinct words' hashes,
    and for each word its number among these."""
    known, open_slices, sizes = _WordHashes(), {}, Counter()

    def packed(purpose: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        ids = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([purpose], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                pa.array([_pack(words)], pa.binary()),
                pa.array([_pack(tokens.astype(np.uint32))], pa.binary()),
            ],
            ["purpose", "ids", "lengths", "words", "tokens"],
        )

    for batch in batches:
        for at, (purpose, text) in enumerate(zip(batch["purpose"].to_pylist(), utf8(batch["text"]))):
            words = [*(text or b"").lower().split(), _END]
            if len(known) > _REMEMBERED:
                known.clear()
            ids, texts = open_slices.setdefault(purpose, ([], []))
            ids.append(batch["id"].slice(at, 1))
            texts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            sizes[purpose] += len(words)
            if sizes[purpose] >= SLICE_WORDS:
                yield packed(purpose, *open_slices.pop(purpose))
                sizes[purpose] = 0
    for purpose, (ids, texts) in open_slices.items():
        yield packed(purpose, ids, texts)


def _grams(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's distinct words and pairs as sorted keys, how often each stands there, and
    the numbers of each word, of the pair that ends with it and of the word before."""
    distinct, tokens = _unpack(words), _unpack(tokens, np.uint32)
    hashes = distinct[tokens]
    before = np.concatenate([hashes[-1:], hashes[:-1]])  # the last one is an end
    pairs = before * np.uint64(0x9E3779B97F4A7C15) + hashes * np.uint64(0xD6E8FEB86659FD93)
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    pairs = (pairs ^ pairs >> np.uint64(29)) | np.uint64(1)  # words have even keys
    pairs, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    keys = np.concatenate([distinct, pairs])
    order = np.argsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    word = place[tokens]
    counts = np.concatenate([np.bincount(tokens, minlength=len(distinct)), counts])
    return keys[order], counts[order], word, place[len(distinct) + pair], np.concatenate([word[-1:], word[:-1]])


def _requests(n_blocks: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                number, purpose, words, tokens = (batch[c][row].as_py() for c in ("slice", "purpose", "words", "tokens"))
                keys, counts, *_ = _grams(words, tokens)
                block = (keys >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
                cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(keys)]
                parts = list(zip(cuts, cuts[1:]))
                requests = pa.Table.from_arrays(
                    [
                        pa.array([int(block[a]) for a, _ in parts], pa.int64()),
                        pa.array([number] * len(parts), pa.int64()),
                        pa.array([purpose] * len(parts), pa.int32()),
                        pa.array([_pack(keys[a:b]) for a, b in parts], pa.binary()),
                        pa.array([_pack(counts[a:b].astype(np.uint32)) for a, b in parts], pa.binary()),
                    ],
                    ["block", "slice", "purpose", "keys", "counts"],
                )
                yield from _in_batches(requests)

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """A block's counts for each slice: in the counted texts and in those set aside."""
    parts = [_unpack(k.as_py()) for k in asked["keys"]]
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    cuts = np.cumsum([0, *map(len, parts)])
    del parts
    totals = {COUNTED: np.zeros(len(keys), np.uint64), SET_ASIDE: np.zeros(len(keys), np.uint64)}
    for a, b, purpose, counts in zip(cuts, cuts[1:], asked["purpose"].to_pylist(), asked["counts"]):
        if purpose in totals:
            totals[purpose][at[a:b]] += _unpack(counts.as_py(), np.uint32)
    learned = int(((totals[COUNTED] + totals[SET_ASIDE] > 0) & (keys % np.uint64(2) == 0)).sum())
    replies = [pa.array([_pack_counts(t[at[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for t in totals.values()]
    words = pa.array([learned, *[0] * (len(cuts) - 2)], pa.int64())
    answers = pa.Table.from_arrays(
        [asked["slice"], asked["block"], asked["purpose"], *replies, words], ["slice", "block", "purpose", "counted", "set_aside", "new_words"]
    )
    return pa.Table.from_batches(_in_batches(answers), answers.schema)


def _counts(answers: pa.Table, *purposes: str) -> np.ndarray:
    """The counts of a slice's keys, in their order."""
    rows = answers.sort_by("block")
    return sum(np.concatenate([_unpack_counts(x.as_py()) for x in rows[p]]).astype(float) for p in purposes)


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.frexp(seen)[1]  # 0, 1, 2-3, 4-7 and so on


def _share(count: np.ndarray, of: np.ndarray | float) -> np.ndarray:
    return count / np.maximum(of, 1)


def _likelihood_ratios(n_counted: int, n_words: int):
    """How the words of texts set aside were foreseen by the counted ones, as numbers of
    words by bucket and rounded ratios of the estimates to an equal share."""

    def tally(slices: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, word, pair, before = _grams(*(slices[c][0].as_py() for c in ("words", "tokens")))
        counts = _counts(answers, "counted")
        ratios = np.array([_share(counts[word], n_counted), _share(counts[pair], counts[before])]) * (n_words + 1)
        steps = np.where(ratios > 0, np.rint(_STEPS * np.log2(np.maximum(ratios, 1e-300))), _NEVER).astype(int)
        rows, n = np.unique(np.stack([_bucket(counts[before]), *steps]), axis=1, return_counts=True)
        return pa.Table.from_arrays([*map(pa.array, rows.astype(np.int64)), pa.array(n)], ["bucket", "word", "pair", "n"])

    return tally


def mixture_weights(bucket: np.ndarray, ratios: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the estimates (columns) in each bucket (rows), by expectation-maximisation.
    ``ratios`` has each estimate's probability, up to a factor common to its row, of words
    that stand ``n`` times.  A bucket without words takes the weights of the one below."""
    weights = np.full((_BUCKETS, ratios.shape[1]), 1 / ratios.shape[1])
    for _ in range(_ROUNDS):
        shares = weights[bucket] * ratios
        uses = np.full_like(weights, 0.5)  # so that no estimate is ruled out
        np.add.at(uses, bucket, shares * (n / shares.sum(axis=1))[:, None])
        weights = uses / uses.sum(axis=1, keepdims=True)
    for empty in np.setdiff1d(np.arange(1, _BUCKETS), bucket):
        weights[empty] = weights[empty - 1]
    return weights


def _scores(n_learned: int, n_words: int, weights: np.ndarray):
    def score(slices: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, word, pair, before = _grams(*(slices[c][0].as_py() for c in ("words", "tokens")))
        counts = _counts(answers, "counted", "set_aside")
        seen, own = counts[before], weights[_bucket(counts[before])]
        mixed = own[:, 0] / (n_words + 1) + own[:, 1] * _share(counts[word], n_learned) + own[:, 2] * _share(counts[pair], seen)
        # Estimates that nothing was counted for leave their weight to the others.
        mixed /= own[:, 0] + own[:, 1] * (n_learned > 0) + own[:, 2] * (seen > 0)
        lengths = slices["lengths"][0].values.to_numpy()
        starts = np.cumsum(lengths) - lengths
        base = np.log10((counts[word] + 1) / (n_learned + n_words + 1))
        sums = [np.add.reduceat(x, starts) for x in ((counts[word] > 0).astype(np.int64), base, np.log10(mixed))]
        held_out = pa.array(np.full(len(lengths), slices["purpose"][0].as_py() == SCORED))
        return pa.Table.from_arrays(
            [slices["ids"][0].values, held_out, pa.array(lengths), *map(pa.array, sums)],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out`` (not learned from), ``n_tokens``,
    ``n_known`` (of them in the texts learned from), ``train_tokens`` (all tokens there), and
    two log10 probabilities: ``base_score``, by word counts plus one, and ``score``, by the
    model.

    ``learn`` tells which rows to learn from; null means no.  Words end at ASCII white
    space, A-Z count as lower case, and every text has an end, which counts as a token; a
    null or empty text is its end alone.  Repeated rows count and are scored each time.  One
    text in ten, chosen by its content, is set aside for the weights.  With nothing to learn
    from, all tokens are equally likely.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    aside = F.pmod(F.xxhash64(text), F.lit(10)) == 0
    purpose = F.when(learn & aside, SET_ASIDE).when(learn, COUNTED).otherwise(SCORED)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), purpose.cast("int").alias("purpose"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    with small_batches(spark), scratch_folder(spark, "language-model") as folder:
        columns = f"purpose int, ids array<{id_type}>, lengths array<long>, words binary, tokens binary"
        rows.mapInArrow(_slices, columns).withColumn("slice", F.monotonically_increasing_id()).write.parquet(f"{folder}/slices")
        slices = spark.read.parquet(f"{folder}/slices")
        size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
        sizes = {r[0]: r[1] for r in slices.groupBy("purpose").agg(F.sum(size)).collect()}
        n_counted = sizes.get(COUNTED, 0)
        n_learned = n_counted + sizes.get(SET_ASIDE, 0)
        n_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(sizes.values()) // BLOCK_WORDS)
        asked = slices.mapInArrow(_requests(n_blocks), "block long, slice long, purpose int, keys binary, counts binary")
        answered = asked.groupBy("block").applyInArrow(_answers, "slice long, block long, purpose int, counted binary, set_aside binary, new_words long")
        answered.write.parquet(f"{folder}/answers")
        answers = spark.read.parquet(f"{folder}/answers")
        n_words = answers.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]

        def with_answers(wanted: Column, work, columns: str) -> DataFrame:
            own = answers.where(wanted).select("slice", "block", "counted", "set_aside")
            return slices.where(wanted).groupBy("slice").cogroup(own.groupBy("slice")).applyInArrow(work, columns)

        ratios = with_answers(
            F.col("purpose") == SET_ASIDE, _likelihood_ratios(n_counted, n_words), "bucket long, word long, pair long, n long"
        )
        # At most one row per bucket and pair of rounded ratios, however large the corpus.
        found = np.array(ratios.groupBy("bucket", "word", "pair").agg(F.sum("n")).collect(), np.int64).reshape(-1, 4)
        steps = np.insert(found[:, 1:3], 0, 0, axis=1)
        weights = mixture_weights(found[:, 0], np.where(steps > _NEVER, 2.0 ** (steps / _STEPS), 0), found[:, 3])
        scored = with_answers(
            F.lit(True), _scores(n_learned, n_words, weights), f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        )
        return scored.withColumn("train_tokens", F.lit(n_learned).cast("long")).checkpoint()


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by a model of the documents themselves.  One in seven, chosen
    by the checksum of its id, is held out of training."""
    docs = read_text_table(spark, tables_dir, "documents")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
