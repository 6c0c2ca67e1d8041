"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codewords, one a
half, is a cell of the product grid, and every vector lies in one cell. A vector
looks for its neighbours in the cells that it comes to first when both halves'
codewords are traversed together from the nearest on (the multi-sequence order).
How far to go follows from the target recall: vectors drawn at the similarity
limit around a sample show how far away a neighbour's cell can be.

What is found is verified by the cosine in double precision. Cells are worked
off in blocks of bounded size, and blocks return counts and a few links that
keep their groups connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.components import component_labels
from vaultline.session import ensure_checkpoint_dir

#: Vectors that codebooks and reach are fitted on, about.
SAMPLE_ROWS = 20_000
#: Vectors in a block, about, and in a cell if the codebooks are not at their limit.
BLOCK, CELL, MOST_WORDS = 1000, 400, 256


class Grid(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    reach: float


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.asarray(vectors, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, :(x.shape[1] + 1) // 2], x[:, (x.shape[1] + 1) // 2:]


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(axis=1)[:, None] - 2 * x @ book.T + (book ** 2).sum(axis=1)


def fit_codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means of one half."""
    rng = np.random.default_rng(17)
    book = x[rng.permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        nearest = _squares(x, book).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(book))
        for d in range(x.shape[1]):
            book[n > 0, d] = np.bincount(nearest, x[:, d], len(book))[n > 0] / n[n > 0]
    return np.unique(book, axis=0)


def _lags(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of each vector from the region of each codeword, as far as the border with its own tells."""
    squares = _squares(half, book)
    own = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(_squares(book, book), 0))[own]
    gap = squares - squares[np.arange(len(half)), own][:, None]
    return np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0) ** 2


def cells(x: np.ndarray, grid: Grid) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own cell and the cells it visits, its own among them."""
    lags = [_lags(h, b) for h, b in zip(_halves(x), grid.books)]
    own = [_squares(h, b).argmin(axis=1) for h, b in zip(_halves(x), grid.books)]
    width = len(grid.books[1])
    order = [lag.argsort(axis=1, kind="stable") for lag in lags]
    near = [np.take_along_axis(lag, o, axis=1) for lag, o in zip(lags, order)]
    visits: list[list[np.ndarray]] = [[] for _ in x]
    for i in range(near[0].shape[1]):
        open_ = np.flatnonzero(near[0][:, i] <= grid.reach)
        if not len(open_):
            break
        # the further the first half has gone, the fewer codewords of the second are in reach
        many = (near[1][open_] <= (grid.reach - near[0][open_, i])[:, None]).sum(axis=1)
        for row, n in zip(open_, many):
            visits[row].append(order[0][row, i] * width + order[1][row, :n])
    own_cell = own[0] * width + own[1]
    return own_cell, [np.union1d(np.concatenate(v) if v else own_cell[r:r + 1], own_cell[r:r + 1]) for r, v in enumerate(visits)]


def fit_grid(sample: np.ndarray, n_rows: int, similarity: float, recall: float) -> Grid:
    """Codebooks for ``n_rows`` vectors, and the reach that finds ``recall`` of the neighbours at the limit."""
    size = int(np.clip(np.ceil(np.sqrt(n_rows / CELL)), 1, MOST_WORDS))
    books = tuple(fit_codebook(h, size) for h in _halves(sample))
    rng = np.random.default_rng(23)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    norm = np.linalg.norm(aside, axis=1, keepdims=True)
    aside = np.divide(aside, norm, out=np.zeros_like(aside), where=norm > 0)
    neighbours = similarity * sample + np.sqrt(1 - similarity ** 2) * aside
    lag = sum(_lags(h, b)[np.arange(len(h)), _squares(o, b).argmin(axis=1)]
              for h, o, b in zip(_halves(sample), _halves(neighbours), books))
    return Grid(books, float(np.quantile(lag, recall)))


def _groups(hits: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches over the true cells of ``hits``."""
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(hits, b, top).min(axis=1))
        new_b = np.minimum(b, np.where(hits, new_a[:, None], top).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def compare(members: pa.StructArray, visitors: pa.StructArray, similarity: float) -> list[tuple[int, int, int]]:
    """(node, label, links) of a block of members and a block of visitors of one cell.

    A pair that both vectors' visits find counts where the member's cell is smaller, or the member's id in one cell.
    """
    m, v = (dict(zip((f.name for f in rows.type), rows.flatten())) for rows in (members, visitors))
    hits = _unit(_matrix(v["vector"])) @ _unit(_matrix(m["vector"])).T >= similarity
    i, j = np.nonzero(hits)
    if not len(i):
        return []
    node_m, cell_m, n_m = (m[c].to_numpy() for c in ("node", "cell", "n"))
    node_v, cell_v, n_v = (v[c].to_numpy() for c in ("node", "cell", "n"))
    # which of the visitors' cells each member visits in turn
    known, at = np.unique(cell_v, return_inverse=True)
    visited, by = m["visits"].flatten().to_numpy(), m["visits"].value_parent_indices().to_numpy()
    place = np.minimum(np.searchsorted(known, visited), len(known) - 1)
    back = np.zeros((len(members), len(known)), bool)
    back[by[known[place] == visited], place[known[place] == visited]] = True
    later = (cell_m[j] > cell_v[i]) | ((cell_m[j] == cell_v[i]) & (node_m[j] >= node_v[i]))
    hits[i, j] = ~(back[j, at[i]] & later)
    links_v, links_m = hits @ n_m, n_v @ hits
    label_v, label_m = _groups(hits, node_v, node_m)
    rows = [*zip(node_v, label_v, links_v), *zip(node_m, label_m, links_m)]
    return [(int(a), int(b), int(c)) for a, b, c in rows if c]


def _placed(rows: DataFrame, grid: Grid) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own, visits = cells(_unit(_matrix(part.column("vector"))), grid)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own.astype(np.int32)), pa.array([x.astype(np.int32) for x in visits], pa.list_(pa.int32()))],
                    ["node", "n", "vector", "cell", "visits"])
    kind = rows.schema["vector"].dataType.simpleString()
    return rows.select("node", "n", "vector").mapInArrow(run, f"node long, n long, vector {kind}, cell int, visits array<int>")


def _blocks(rows: DataFrame, at: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of the rows of each cell packed into blocks of about ``BLOCK``: (at, lot, name)."""
    sizes = rows.groupBy(at).agg(F.ceil(F.count("*") / BLOCK).alias("lots"))
    lot = F.pmod(F.xxhash64("node"), F.col("lots")).cast("int")
    return rows.join(F.broadcast(sizes), at).groupBy(F.col(at).alias("at"), lot.alias(f"lot_{name}")).agg(
        F.collect_list(F.struct(*columns)).alias(name))


def near_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.995) -> DataFrame:
    """One row per vector: vec_id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of different lengths are searched apart. Vectors that are null or zero
    or hold a null or non-finite component link with nothing. ``vec_id`` must be
    unique and not null.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # vectors of floats stay as small as they are until they are compared
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
    good, length = F.coalesce(usable(F.col("vector")), F.lit(False)), F.size("vector")
    lengths = [r["d"] for r in rows.where(good).groupBy(length.alias("d")).count().where("count > 1").orderBy("d").collect()]
    alone = rows.where(~(good & length.isin(lengths))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return reduce(DataFrame.unionByName, [_linked(rows.where(good & (length == d)), similarity, recall) for d in lengths] + [alone])


def _linked(rows: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``near_vectors`` for usable vectors of one length. Equal ones count as one while searching and link with each other."""
    directed = rows.withColumn("print", F.sha2(F.to_json("vector"), 256))
    groups = directed.groupBy("print").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))
    named = directed.join(groups, "print").checkpoint()
    nodes = named.where(F.col("vec_id") == F.col("node"))
    n_rows = nodes.count()
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, SAMPLE_ROWS / n_rows)))
    sample = [r["vector"] for r in drawn.orderBy("node").select("vector").collect()]
    if not sample:
        sample = [nodes.first()["vector"]]
    placed = _placed(nodes, fit_grid(_unit(sample), n_rows, similarity, recall)).checkpoint()

    members = _blocks(placed, "cell", "members", ("node", "n", "vector", "cell", "visits"))
    # every vector goes to each cell that it visits, so visitors carry no more than a comparison needs
    visitors = _blocks(placed.withColumn("visited", F.explode("visits")), "visited", "visitors", ("node", "n", "vector", "cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = compare(batch.column("members")[row].values, batch.column("visitors")[row].values, similarity)
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
                                                 ["node", "label", "links"])
    found = members.join(visitors, "at").select("members", "visitors").mapInArrow(
        run, "node long, label long, links long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("label").alias("b")).distinct())
    known = named.select("vec_id", "node", "n").join(links, "node", "left").join(labels, "node", "left")
    component = F.coalesce("label", "node")
    return known.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
