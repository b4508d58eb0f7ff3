"""Likelihood of whole texts under a unigram model that sums over segmentations.

A word can be produced whole, with a probability learned from the training texts,
or from the pieces of an existing subword vocabulary in any segmentation. The
forward recursion over the word's bytes adds up all its segmentations, so unseen
words get a sensible probability instead of a constant. The vocabulary's own scores
weight the pieces at first; their expected use in the distinct training words then
adapts the weights to the corpus. Absolute discounting sets how much of the total
goes to the pieces.

Texts fall into a few groups by their letters, mostly languages, and each group has
its own word and piece probabilities. A text's score is the probability of its group
times that of its tokens in the group.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.lattice import LONGEST_WORD, WORDS_AT_ONCE, Lattice
from factorlake.llm.tables import read_table, stored, training_rows
from factorlake.llm.text_groups import byte_counts, fit_groups, group_of
from factorlake.llm.words import LOWER, WHITE_SPACE, Block, blocks, byte_hashes

HEAD_WORDS = 1 << 18
GROUPS = 8
SMALL = 1e-200
END = b"\n"  # the token after a text's last word; no word holds white space
END_HASH = int(byte_hashes(np.frombuffer(END, dtype=np.uint8), np.array([0]), np.array([1])).view(np.int64)[0])


def piece_probabilities(path: str) -> dict[bytes, float]:
    """Probabilities of the pieces in a SentencePiece file; a space stands for the start of a word.

    Byte pieces cover every other string. The scores of a merge-based vocabulary are
    negative ranks, which Zipf's law turns into probabilities; true log probabilities
    are taken as they are.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(vocabulary.vocab_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.get_score(i) < -1e8)]
    scores = {i: vocabulary.get_score(i) for i in ids if not vocabulary.is_byte(i)}
    ranked = min(scores.values()) < -1000
    last = 1 + max(-s for s in scores.values())
    weights: dict[bytes, float] = {}
    for i in ids:
        if vocabulary.is_byte(i):
            piece, weight = bytes([int(vocabulary.id_to_piece(i)[1:-1], 16)]), 1 / last if ranked else math.exp(min(scores.values()))
        else:
            piece, weight = vocabulary.id_to_piece(i).replace("\u2581", " ").encode(), 1 / (1 - scores[i]) if ranked else math.exp(scores[i])
        weights[piece] = weights.get(piece, 0.0) + weight
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


def word_log10(word: bytes, pieces: Mapping[bytes, float], longest: int) -> float:
    """log10 of the summed probability of all segmentations of a word.

    Sums are scaled up whenever they become very small, so no word is too long.
    """
    text = b" " + word
    sums, exponent = [1.0], 0.0
    for end in range(1, len(text) + 1):
        total = 0.0
        for start in range(max(0, end - longest), end):
            p = pieces.get(text[start:end])
            if p is not None:
                total += sums[start] * p
        sums.append(total)
        if 0 < total < SMALL:
            low = max(0, end - longest)
            sums[low:] = [s / SMALL for s in sums[low:]]
            exponent += math.log10(SMALL)
    return math.log10(sums[-1]) + exponent if sums[-1] > 0 else -math.inf


def adapt_pieces(words: DataFrame, pieces: Mapping[bytes, float], n_groups: int, rounds: int = 3, prior: float = 1000.0) -> np.ndarray:
    """Piece probabilities (pieces, groups) by expectation maximisation over the distinct training words of each group.

    The given probabilities are the start and, with the weight of ``prior`` uses, stay part of
    the result, as do those of all groups together. Long words are taken in runs.
    """
    lattice, given = Lattice(list(pieces)), np.array(list(pieces.values()))
    adapted = np.repeat(given[:, None], n_groups, axis=1)
    names = [f"uses{k}" for k in range(n_groups)]
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast((lattice, lattice.scaled(adapted)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, scaled = shared.value
            uses = np.zeros(scaled.shape)
            for batch in batches:
                present = np.column_stack([c.to_numpy() > 0 for c in batch.columns[1:]]).astype(float)
                runs = [(word[at : at + LONGEST_WORD], i) for i, word in enumerate(batch.column(0).to_pylist()) for at in range(0, len(word), LONGEST_WORD)]
                for first in range(0, len(runs), WORDS_AT_ONCE):
                    own, rows = zip(*runs[first : first + WORDS_AT_ONCE], strict=True)
                    uses += lattice.uses(list(own), present[list(rows)], scaled)
            used = np.flatnonzero(uses.any(axis=1))
            yield pa.record_batch([pa.array(used), *(pa.array(uses[used, k]) for k in range(n_groups))], ["piece", *names])

        seen = words.where("trained > 0").select("word", *_trained(n_groups))
        found = seen.mapInArrow(run, "piece long, " + ", ".join(f"{n} double" for n in names))
        uses = np.zeros(adapted.shape)
        for row in found.groupBy("piece").agg(*(F.sum(n).alias(n) for n in names)).collect():
            uses[row["piece"]] = row[1:]
        everywhere = (uses.sum(axis=1) + prior * given) / (uses.sum() + prior)
        adapted = (uses + prior / 10 * everywhere[:, None]) / (uses.sum(axis=0) + prior / 10)
    return adapted


def _trained(n_groups: int) -> list[str]:
    return [f"trained{k}" for k in range(n_groups)]


def _groups_in(block: Block, groups: np.ndarray) -> np.ndarray:
    return group_of(byte_counts(block.data, block.bounds), groups)


def count_words(docs: DataFrame, doc_id: str, text: str, parts: int, held_out: int, groups: np.ndarray) -> DataFrame:
    """Distinct tokens of all texts with ``seen`` (all uses), ``trained`` (uses in training texts) and the latter by group."""
    names = _trained(len(groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1), WHITE_SPACE, LOWER):
                hashes, first, inverse = np.unique(block.hashes, return_index=True, return_inverse=True)
                group = np.where(learn[block.first_row : block.first_row + block.rows], _groups_in(block, groups), len(groups))
                rows = block.row_of_word()
                uses = np.bincount(inverse * (len(groups) + 1) + group[rows], minlength=len(hashes) * (len(groups) + 1)).reshape(len(hashes), -1)
                uses = np.vstack([uses, np.bincount(group, minlength=len(groups) + 1)])
                words = pa.array([*(block.word(i) for i in first.tolist()), END], pa.binary())
                hashes = pa.array(np.append(hashes.view(np.int64), END_HASH))
                yield pa.record_batch([hashes, words, pa.array(uses.sum(axis=1)), *(pa.array(uses[:, k]) for k in range(len(groups)))], ["hash", "word", "seen", *names])

    rows = docs.select(training_rows(doc_id, parts, held_out).alias("learn"), F.col(text).alias("text"))
    counted = rows.mapInArrow(run, "hash long, word binary, seen long, " + ", ".join(f"{n} long" for n in names))
    summed = counted.groupBy("hash", "word").agg(*(F.sum(n).alias(n) for n in ("seen", *names)))
    return summed.withColumn("trained", sum((F.col(n) for n in names[1:]), F.col(names[0])))


def word_scores(words: DataFrame, pieces: Mapping[bytes, float], adapted: np.ndarray) -> tuple[DataFrame, int]:
    """Each token's log10 probability in every group (``score``) and its additively smoothed one (``base``); also the number of training tokens.

    A group that does not know a word takes it from all groups' words or from its pieces; the
    share of the pieces is that of words new to the whole corpus.
    """
    n_groups = adapted.shape[1]
    names = _trained(n_groups)
    wanted = [F.sum(n) for n in ("trained", *names)] + [F.count_if(F.col(n) > 0) for n in ("trained", *names)] + [F.count_if(F.col("trained") == k) for k in (1, 2)]
    found = np.array([x or 0 for x in words.agg(*wanted).first()], dtype=float)
    (total, *totals), (types, *own_types), (once, twice) = found[: n_groups + 1], found[n_groups + 1 : -2], found[-2:]
    cut = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    new = cut * types / total if total else 1.0
    spread = np.where(np.array(totals) > 0, cut * np.array(own_types) / np.maximum(totals, 1), 1.0)
    from_pieces = np.minimum(1.0, new / np.maximum(spread, 1e-300))
    floor = 0.1 / (total + 0.1 * (types + 1))
    lattice = Lattice(list(pieces))
    shared = words.sparkSession.sparkContext.broadcast((lattice, list(pieces), adapted))

    def spelled(words: list[bytes]) -> np.ndarray:
        lattice, names, adapted = shared.value
        out = np.zeros((len(words), n_groups))
        short = [i for i, w in enumerate(words) if len(w) <= LONGEST_WORD]
        scaled = lattice.scaled(adapted)
        for first in range(0, len(short), WORDS_AT_ONCE):
            own = short[first : first + WORDS_AT_ONCE]
            out[own] = lattice.log10([words[i] for i in own], scaled)
        if len(short) < len(words):
            for k in range(n_groups):
                known = dict(zip(names, adapted[:, k].tolist(), strict=True))
                for i in set(range(len(words))).difference(short):
                    out[i, k] = word_log10(words[i], known, max(map(len, names)))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column(3).to_numpy().astype(float)
            own = np.column_stack([c.to_numpy() for c in batch.columns[4:]])
            anywhere = np.maximum(count - cut, 0) / max(total - cut * types, 1e-300)
            whole = np.maximum(own - cut, 0) / np.maximum(totals, 1) + spread * (1 - from_pieces) * anywhere[:, None]
            with np.errstate(divide="ignore"):
                score = np.logaddexp2(np.log2(whole), np.log2(spread * from_pieces) + spelled(batch.column(1).to_pylist()) / math.log10(2)) * math.log10(2)
            base = np.log10((count + 0.1) * floor / 0.1)
            scores = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * n_groups, pa.int32()), pa.array(score.astype(np.float32).ravel()))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(count > 0), pa.array(base), scores], ["hash", "seen", "known", "base", "score"])

    columns = words.select("hash", "word", "seen", "trained", *names)
    return columns.mapInArrow(run, "hash long, seen long, known boolean, base double, score array<float>"), int(total)


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most ``most``: all above a frequency taken from a histogram of a few hundred levels."""
    level = F.floor(F.log2("seen") * 16)
    total, lowest = 0, float("inf")
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return words.where(level >= lowest)


def text_likelihood(docs: DataFrame, pieces: Mapping[bytes, float], doc_id: str = "doc_id", text: str = "text", parts: int = 10, held_out: int = 0, head_words: int = HEAD_WORDS, n_groups: int = GROUPS) -> DataFrame:
    """log10 probability of every text under a model learned from the rows not held out.

    Words are lower-cased (A-Z) runs between ASCII white space, and each text ends with one
    more token. Up to ``head_words`` of the most frequent words are sent to every task; the others are
    looked up by a join, in which no word can be frequent. Null texts are empty. One row per
    id: rows that repeat an id are scored as one longer text. Words are told apart by 64-bit hashes.
    """
    training = docs.where(training_rows(doc_id, parts, held_out)).select(F.col(text).alias("text"))
    groups = fit_groups(training, training.count(), n_groups)
    words = stored(count_words(docs, doc_id, text, parts, held_out, groups), "word-counts")
    scored, total = word_scores(words, pieces, adapt_pieces(words, pieces, n_groups))
    scored = stored(scored, "words")
    ends = words.where(F.col("hash") == END_HASH).select(*_trained(n_groups)).first() or [0] * n_groups
    end = scored.where(F.col("hash") == END_HASH).select(F.col("known").cast("int"), "base", "score").first() or (0, 0.0, [0.0] * n_groups)
    end = (end[0], end[1], np.array(end[2]) + np.log10((np.array(ends) + 1) / (sum(ends) + n_groups)))
    head = frequent_words(scored, head_words).toArrow().combine_chunks().sort_by("hash")
    columns = [head[name].to_numpy() for name in ("hash", "known", "base")]
    columns.append(head["score"].combine_chunks().flatten().to_numpy().reshape(-1, n_groups))
    shared = docs.sparkSession.sparkContext.broadcast(columns)
    rest = pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_hashes, known, base, score = shared.value
        for batch in batches:
            for block in blocks(batch.column(1), WHITE_SPACE, LOWER):
                hashes, inverse = np.unique(block.hashes.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(known_hashes, hashes), max(0, len(known_hashes) - 1))
                found = known_hashes[at] == hashes if len(known_hashes) else np.zeros(len(hashes), dtype=bool)
                rows, group = block.row_of_word(), _groups_in(block, groups)
                listed = found[inverse]
                own, place = rows[listed], at[inverse[listed]]
                sums = [np.bincount(own, v, block.rows) for v in (known[place], base[place], score[place, group[own]])]
                pairs, n = np.unique(rows[~listed] * max(1, len(hashes)) + inverse[~listed], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(block.rows + 1) * max(1, len(hashes)))
                others = pa.StructArray.from_arrays([pa.array(hashes[pairs % max(1, len(hashes))]), pa.array(n)], ["hash", "n"])
                yield pa.record_batch([
                    batch.column(0).slice(block.first_row, block.rows), pa.array(group), pa.array(np.diff(block.offsets) + 1), pa.array((sums[0] + end[0]).astype(np.int64)),
                    pa.array(sums[1] + end[1]), pa.array(sums[2] + end[2][group]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others).cast(rest),
                ], ["id", "text_group", "n_tokens", "n_known", "base", "score", "rest"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    partly = docs.select(F.col(doc_id).alias("id"), text).mapInArrow(run, f"id {id_type}, text_group long, n_tokens long, n_known long, base double, score double, rest array<struct<hash:long,n:long>>")
    partly = stored(partly, "partly-scored")
    own_score = F.get("score", F.col("text_group").cast("int")).cast("double")
    looked_up = partly.select("id", "text_group", F.inline("rest")).join(scored, "hash").select(
        "id", F.lit(0).alias("n_tokens"), (F.col("n") * F.col("known").cast("long")).alias("n_known"), (F.col("n") * F.col("base")).alias("base"), (F.col("n") * own_score).alias("score")
    )
    sums = [F.sum(c).alias(a) for c, a in (("n_tokens", "n_tokens"), ("n_known", "n_known"), ("base", "base_score"), ("score", "score"))]
    return partly.drop("rest", "text_group").unionByName(looked_up).groupBy(F.col("id").alias(doc_id)).agg(*sums).withColumn("train_tokens", F.lit(total).cast("long"))


def document_likelihood(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """log10 probability of every document, learned from nine tenths of the ids.

    ``vocabulary`` is a SentencePiece file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    pieces = piece_probabilities(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = text_likelihood(read_table(spark, folder, "documents"), pieces)
    return scored.select("doc_id", (~training_rows("doc_id", 10, 0)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
