"""Score texts with a log-bilinear language model learned from the corpus.

Tokens are lower-cased words (A-Z only) between white space, and one end per
text. The model predicts a token from the vectors of the words before it,
scaled by their distance and summed to a query. It does so in two steps, the
class of the token and then the token within its class. In both, the product
of the query with the vector of each choice, plus its bias, gives the logits.
Classes hold tokens of like frequency, and the most frequent tokens are classes
of their own, so that few products give a probability that is normalised over
all tokens.

The frequent tokens have vectors of their own, as context and as output. Of the
others there may be any number: they are grouped by a hash of their last three
bytes. A group has vectors of its own, and its tokens split its probability by
add-one smoothed counts, with one share for a token never seen. So the
probabilities of all tokens sum to one at every position.

Training uses noise-contrastive estimation in both steps: every partition of the
corpus trains from the same start on all of its texts, and the models are
averaged. Counts cover all training texts. Tokens beyond the table of frequent
ones get their counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.storage import on_batches, on_table, stored
from fleetdoc.llm.words import SPACED, WordTable, mix, pieces

# Tokens that every task holds, with their counts and vectors.
FREQUENT = 1 << 17
# Hash values of endings, which group the rarer tokens: the lowest bits of a token.
ENDINGS = 1 << 12
DIMENSIONS, BEFORE, CLASSES = 16, 4, 256
NOISE, CLASS_NOISE, BATCH, RATE, DAMPING = 32, 2, 2048, 0.1, 0.01
# Rows of the model that are averaged together.
BLOCK = 512
END = np.uint64(0x5A17E5C0DE0F3000)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end, and where each text starts.

    The lowest bits of a hash depend on the last three bytes of the word alone.
    """
    table = WordTable(data, bounds, SPACED)
    first = table.first + np.arange(len(bounds))
    out = np.empty(first[-1], dtype=np.uint64)
    is_end = np.zeros(len(out), dtype=bool)
    is_end[first[1:] - 1] = True
    ending = np.zeros(len(table.ends), dtype=np.uint64)
    for back in range(1, 4):
        ending = ending << np.uint64(8) | table.data[np.maximum(table.ends - back, table.starts)]
    low = np.uint64(ENDINGS - 1)
    out[is_end], out[~is_end] = END, table.hashes & ~low | mix(ending) & low
    return out, first


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    names, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    return names, np.bincount(place, np.concatenate([n for _, n in parts]), len(names)).astype(np.int64)


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each ``token`` (by hash) occurs in the ``text`` column: ``n``."""

    def count(batches):
        parts, held = [], 0
        for _, data, bounds in pieces(batches, "text"):
            parts.append(np.unique(tokens(data, bounds)[0], return_counts=True))
            held += len(parts[-1][0])
            if held > 4_000_000:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held > 2_000_000:
                    yield from _counted(parts)
                    parts, held = [], 0
        if parts:
            yield from _counted([_merged(parts)])

    def _counted(parts):
        yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Outputs of the model: frequent tokens by rank, then groups of endings.

    ``names`` and ``counts``: hashes and counts of the frequent tokens, most
    frequent first; ``rest``: smoothed counts of the others by ending;
    ``distinct``: how many tokens there are.
    """

    def __init__(self, names: np.ndarray, counts: np.ndarray, rest: np.ndarray, distinct: int):
        self.size, self.groups = len(names), int(np.clip(distinct // 64, 1, ENDINGS))
        self.order = np.argsort(names)
        self.known = names[self.order]
        rest = np.bincount(np.arange(ENDINGS) % self.groups, rest, self.groups)
        # Each group has one share for a token never seen.
        weights = np.concatenate([counts + 1.0, rest + 1])
        self.logs = np.log10(weights)
        # Classes of about equal sums of square roots cost the fewest products. Where each starts:
        spread = np.cumsum(np.sqrt(weights))
        edges = np.searchsorted(spread, np.linspace(0, spread[-1], CLASSES, endpoint=False), "right")
        self.first = np.unique(np.concatenate([edges, [0, len(weights)]]))
        self.sizes = np.diff(self.first)
        # The class of each output.
        self.kinds = np.repeat(np.arange(len(self.sizes), dtype=np.int16), self.sizes)
        totals = np.add.reduceat(weights, self.first[:-1])
        self.class_shares, self.shares = totals / totals.sum(), weights / totals[self.kinds]

    def outputs(self, hashes: np.ndarray) -> np.ndarray:
        """The output that stands for each token."""
        out = self.size + (hashes & np.uint64(ENDINGS - 1)).astype(np.int64) % self.groups
        if self.size:
            place = np.minimum(np.searchsorted(self.known, hashes), self.size - 1)
            found = self.known[place] == hashes
            out[found] = self.order[place[found]]
        return out

    def noise(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outputs to draw from, each about as often as its share of its class.

        Also where those of each class start, and the logarithm of each output's part.
        """
        times = np.maximum(1, np.rint(self.shares * 4096)).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(np.add.reduceat(times, self.first[:-1]))])
        return (np.repeat(np.arange(len(times), dtype=np.int32), times), first,
                np.log(times / np.diff(first)[self.kinds]).astype(np.float32))


class Model:
    """Parameters of the log-bilinear model: rows of one table, with the biases as last column."""

    def __init__(self, table: np.ndarray, words: Vocabulary):
        self.table = table
        outputs = len(words.kinds)
        # Vectors of context words (the last for none), scales by distance, classes, and outputs.
        self.parts = np.split(table, np.cumsum([outputs + 1, BEFORE, len(words.sizes)]))
        self.vectors, self.scales, self.classes, self.outputs = self.parts

    @classmethod
    def start(cls, words: Vocabulary) -> Model:
        """Small random vectors; biases that give each output its share."""
        shape = (2 * len(words.kinds) + 1 + BEFORE + len(words.sizes), DIMENSIONS + 1)
        model = cls(np.random.default_rng(5).standard_normal(shape, np.float32) * np.float32(0.1), words)
        model.vectors[:, -1] = 0
        model.scales[:] = 1 / BEFORE
        model.classes[:, -1], model.outputs[:, -1] = np.log(words.class_shares), np.log(words.shares)
        return model

    def queries(self, line: np.ndarray) -> np.ndarray:
        """For each place but the first ``BEFORE``: the scaled sum of the vectors before it.

        The last column takes the biases.
        """
        return self.sums(self.vectors.take(line, axis=0))

    def sums(self, found: np.ndarray) -> np.ndarray:
        """``queries`` for vectors already looked up."""
        out = found[BEFORE - 1:-1] * self.scales[0]
        for back in range(2, BEFORE + 1):
            out += found[BEFORE - back:-back] * self.scales[back - 1]
        out[:, -1] = 1
        return out


def in_line(outputs: np.ndarray, first: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one line, ``BEFORE`` times ``none`` ahead of each, and the place of each token."""
    places = np.arange(len(outputs)) + BEFORE * np.repeat(np.arange(1, len(first)), np.diff(first))
    line = np.full(len(outputs) + BEFORE * (len(first) - 1), none)
    line[places] = outputs
    return line, places


class Trainer:
    """Noise-contrastive steps on a model of its own, from the common start."""

    def __init__(self, words: Vocabulary):
        self.words, self.model = words, Model.start(words)
        self.squares = Model(np.zeros_like(self.model.table), words)
        self.random, self.noise = np.random.default_rng(7), words.noise()
        self.place = np.empty(len(self.model.vectors), dtype=np.int64)
        self.used = np.zeros(len(self.model.vectors), dtype=np.int64)

    def learn(self, line: np.ndarray) -> None:
        """One pass over a line of texts, in stretches of random order."""
        starts, shares = self.random.permutation(np.arange(0, len(line) - BEFORE, BATCH)), self.words.class_shares
        for at, noise in zip(starts, self.random.choice(len(shares), (len(starts), NOISE), p=shares), strict=True):
            self._step(line[at:at + BATCH + BEFORE], noise)
        self.used += np.bincount(line, minlength=len(self.used))

    def _step(self, line: np.ndarray, noise: np.ndarray) -> None:
        model, words, squares = self.model, self.words, self.squares
        own = np.flatnonzero(line[BEFORE:] < len(words.kinds))
        word = line[BEFORE:].take(own)
        kind, found = words.kinds.take(word), model.vectors.take(line, axis=0)
        query = model.sums(found).take(own, axis=0)
        # The class: how far each score is from telling data and noise apart.
        level = np.log(NOISE * words.class_shares).astype(np.float32)
        target, noisy = model.classes.take(kind, axis=0), model.classes.take(noise, axis=0)
        true = 1 - _chance(np.einsum("nd,nd->n", query, target) - level.take(kind))
        false = -_chance(query @ noisy.T - level.take(noise))
        pull = true[:, None] * target + false @ noisy
        to_classes = _sums(kind, true, query, len(level))
        np.add.at(to_classes, noise, false.T @ query)
        # The token within its class, against others of the class.
        inner = np.flatnonzero(words.sizes.take(kind) > 1)
        pool, first, parts = self.noise
        low, high = first.take(kind.take(inner)), first.take(kind.take(inner) + 1)
        drawn = pool.take((self.random.random((CLASS_NOISE, len(inner))) * (high - low) + low).astype(np.int64))
        choices, query = np.concatenate([word.take(inner)[None], drawn]), query.take(inner, axis=0)
        target = model.outputs.take(choices, axis=0)
        slope = -_chance(np.einsum("knd,nd->kn", target, query) - parts.take(choices) - np.float32(np.log(CLASS_NOISE)))
        slope[0] += 1
        pull[inner] += np.einsum("kn,knd->nd", slope, target)
        # Back to the words before each place.
        pulls, to_vectors = np.zeros((len(line) - BEFORE, DIMENSIONS + 1), np.float32), np.zeros_like(found)
        pulls[own, :-1] = pull[:, :-1]
        to_scales = np.empty_like(model.scales)
        for back in range(1, BEFORE + 1):
            to_vectors[BEFORE - back:-back] += pulls * model.scales[back - 1]
            to_scales[back - 1] = np.einsum("nd,nd->d", pulls, found[BEFORE - back:-back])
        _move(model.scales, squares.scales, np.arange(BEFORE), to_scales)
        _move(model.classes, squares.classes, np.arange(len(level)), to_classes)
        rows, place = self._distinct(line)
        _move(model.vectors, squares.vectors, rows, _sums(place, np.float32(1), to_vectors, len(rows)))
        rows, place = self._distinct(choices.ravel())
        _move(model.outputs, squares.outputs, rows, _sums(place, slope, query, len(rows)))

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rows, and the place of each row among them."""
        count = np.arange(len(rows))
        self.place[rows] = count
        distinct = rows[self.place.take(rows) == count]
        self.place[distinct] = count[:len(distinct)]
        return distinct, self.place.take(rows)

    def changes(self) -> pa.RecordBatch:
        """How far each row moved from the start, in blocks, and how much it counts in the average."""
        moved = (self.model.table - Model.start(self.words).table).astype(np.float16)
        # A context word's vector counts by its use; all others take part in every step.
        weights = np.full(len(moved), self.used[:-1].sum(), dtype=np.float32)
        weights[:len(self.used)] = self.used
        blocks = range(0, len(moved), BLOCK)
        return pa.RecordBatch.from_pydict({
            "block": list(range(len(blocks))), "weights": [weights[at:at + BLOCK].tobytes() for at in blocks],
            "moved": [moved[at:at + BLOCK].tobytes() for at in blocks]})


def _sums(groups: np.ndarray, slopes: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Per group, the sum of the vectors times their slopes."""
    return np.stack([np.bincount(groups, (slopes * column).ravel(), count)
                     for column in np.ascontiguousarray(vectors.T)], axis=1).astype(np.float32)


def _move(part: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """One step of the given rows, shorter the more they have moved before."""
    total = squares.take(rows, axis=0) + slopes ** 2
    squares[rows] = total
    part[rows] = part.take(rows, axis=0) + np.float32(RATE) * slopes / np.sqrt(total + np.float32(DAMPING))


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))


def _average(blocks: pa.Table) -> pa.Table:
    """The weighted mean of the changes that several models made to a block of rows."""
    total, used = 0.0, 1e-9
    for weights, moved in zip(blocks["weights"].to_pylist(), blocks["moved"].to_pylist(), strict=True):
        weights = np.frombuffer(weights, np.float32)[:, None].astype(np.float64)
        total = total + weights * np.frombuffer(moved, np.float16).reshape(len(weights), -1)
        used = used + weights
    return pa.table({"block": blocks["block"][:1], "moved": [(total / used).astype(np.float32).tobytes()]})


def log_chances(model: Model, words: Vocabulary, line: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log10 of the probability at each place of the line: that of the class, and that within the class."""
    queries, outputs = model.queries(line).take(places - BEFORE, axis=0), line.take(places)
    kinds = words.kinds.take(outputs)
    out = _log_shares(queries, model.classes, kinds)
    order = np.argsort(kinds, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(kinds, minlength=len(words.sizes)))])
    for kind in np.flatnonzero((words.sizes > 1) & (np.diff(ends) > 0)):
        rows, low, high = order[ends[kind]:ends[kind + 1]], *words.first[kind:kind + 2]
        out[rows] += _log_shares(queries.take(rows, axis=0), model.outputs[low:high], outputs[rows] - low)
    return out


def _log_shares(queries: np.ndarray, choices: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log10 of the probability of each query's own choice among all of them."""
    # Powers of two are the cheapest to compute.
    table, out = np.ascontiguousarray(choices.T) * np.float32(np.log2(np.e)), np.empty(len(own))
    size = max(1, (1 << 15) // len(choices))
    space, ones = np.empty((min(size, len(own)), len(choices)), np.float32), np.ones(len(choices), np.float32)
    for at in range(0, len(own), size):
        mine = own[at:at + size]
        logits = np.matmul(queries[at:at + size], table, out=space[:len(mine)])
        chosen = logits[np.arange(len(mine)), mine]
        if max(logits.max(), -logits.min()) > 100:
            # Keep the powers in range.
            top = logits.max(axis=1)
            logits -= top[:, None]
            chosen -= top
        out[at:at + size] = chosen - np.log2(np.exp2(logits, out=logits) @ ones)
    return out * np.log10(2)


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``training`` is true.

    Returns per row: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one unigram model)
    and ``score`` (this model), both log10 of the whole text's probability. A
    null or empty text is one end. Without any training text, all tokens count
    as unseen.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("learn"))
    counts = stored(count_tokens(rows.where("learn")), "token-counts")
    ending = F.col("token").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")
    endings = counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).toArrow()
    total, distinct = (sum(endings[x].to_pylist()) for x in ("n", "tokens"))
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    names, often = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    # Smoothed counts of the tokens beyond the frequent ones.
    rest = np.zeros(ENDINGS)
    rest[endings["ending"].to_numpy()] = endings["n"].to_numpy() + endings["tokens"].to_numpy()
    rest -= np.bincount((names & np.uint64(ENDINGS - 1)).astype(np.int64), often + 1, ENDINGS)
    vocabulary = Vocabulary(names, often, rest, distinct)
    words = context.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = None
        for _, data, bounds in pieces(batches, "text"):
            trainer = trainer or Trainer(words.value)
            hashes, first = tokens(data, bounds)
            trainer.learn(in_line(words.value.outputs(hashes), first, len(words.value.kinds))[0])
        if trainer:
            yield trainer.changes()

    learned = rows.where("learn").select("text").mapInArrow(on_batches(learn), "block bigint, weights binary, moved binary")
    blocks = learned.groupBy("block").applyInArrow(on_table(_average), "block bigint, moved binary").toArrow()
    final = Model.start(vocabulary).table
    for block, moved in zip(blocks["block"].to_pylist(), blocks["moved"].to_pylist(), strict=True):
        final[block * BLOCK:(block + 1) * BLOCK] += np.frombuffer(moved, np.float32).reshape(-1, DIMENSIONS + 1)
    final = context.broadcast(final)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        model, at = Model(final.value, known), int(np.random.default_rng().integers(1 << 62))
        for batch, data, bounds in pieces(batches, "text"):
            hashes, first = tokens(data, bounds)
            outputs = known.outputs(hashes)
            frequent, logs = outputs < known.size, known.logs[outputs]
            chance = log_chances(model, known, *in_line(outputs, first, len(known.kinds)))
            # A rare token's part of its group: its count is joined later.
            chance -= np.where(frequent, 0, logs)
            count = np.where(frequent, logs, 0)
            rare = np.flatnonzero(~frequent)
            ends = np.searchsorted(rare, first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(at, at + batch.num_rows)), batch.column("id"), batch.column("learn"),
                 pa.array(np.diff(first)), pa.array(np.add.reduceat(frequent.astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(count, first[:-1])), pa.array(np.add.reduceat(chance, first[:-1])),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                ["row", "id", "learn", "tokens", "known", "base", "chance", "rare"])
            at += batch.num_rows

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = stored(rows.mapInArrow(on_batches(score),
                                    f"row bigint, id {kind}, learn boolean, tokens bigint, known bigint, "
                                    "base double, chance double, rare array<bigint>"), "scores")
    # Counts of the tokens outside the table of frequent ones.
    found = scored.select("row", F.explode("rare").alias("token")).join(counts, "token").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(doc_id), (~F.col("learn")).alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chance") + logs).alias("score"))
