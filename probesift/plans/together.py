"""Growing many boosted-tree models together.

A selection needs dozens of models over the same rows: one per prefix of a ranking, one
per feature set or quarter.  Fitting them one by one costs a few Spark jobs per tree and
model.  Here all models grow their next tree at once: gradients are summed by model, tree
node, variable and bin, the sums are merged, and every node of every model gets its best
split.

Binned rows are small.  While a model's rows fit into one partition, each task gets a copy of
them and grows its models to the end.  More rows stay where they are, and every tree level
takes a Spark job.

Both ways find the same splits: derivatives are rounded so that their sums are exact, whatever
the order.  A model doesn't depend on which others grow beside it: its row and feature
samples follow from the row's key, the feature's name and the tree's number.

Trees minimise log loss by second-order steps.  As variables they use those of the
encoder: a numerical feature with gaps filled by its training mean, an indicator of these
gaps, and each level of a categorical feature.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probesift.functions.names import quote
from probesift.operators.dictionary import FeatureRoles
from probesift.operators.encoding import variable_name
from probesift.operators.metrics import binary_metrics
from probesift.operators.profile import long_values, numeric_imputation_values
from probesift.plans.model import FittedModel
from probesift.settings import MISSING_LEVEL, LearnerSettings, run_folder

#: Groups of the rows of a training and a validation table.
TRAIN, VALID = 0, 1
#: Bins of a numerical variable; splits lie between them.
BINS = 64
#: Most binned values (rows times a model's variables, a byte or two each) that a task holds to grow models alone.
CELLS = 100_000_000
#: Binned values of a partition, over all models that read them in one pass.
PART = 16_000_000
#: Rows of a block, the unit that tasks work on.
BLOCK = 16_384
#: Most combinations of bins by which derivatives are summed at once, and rows for each of them.
COMBINED, ROWS_EACH = 4096, 32
#: Trees after which the margins of the rows start anew from the binned rows.
RESTART = 40
#: Sums that one task merges and looks for cuts in.  If all tasks together have no more, they need no shuffle.
MERGED = 500_000
#: Added to every hessian sum, and the least such sum on each side of a split.
PENALTY, LEAST_HESSIAN = 1.0, 1.0
#: Derivatives are multiples of 1 / EXACT, so sums of them below 2**53 / EXACT have no rounding error.
EXACT = 2.0**28


@dataclass(frozen=True)
class Variable:
    """One column of the binned rows.

    ``kind`` is 'value' (bins between ``edges``, gaps filled with ``fill``), 'missing' (1 for a
    gap) or 'level' (the place in ``levels``; values unknown in training come after the last).
    """

    feature: str
    kind: str
    edges: tuple[float, ...] = ()
    fill: float = 0.0
    levels: tuple[str, ...] = ()

    @property
    def bins(self) -> int:
        return {"value": len(self.edges) + 1, "missing": 2, "level": len(self.levels) + 1}[self.kind]

    @property
    def names(self) -> list[tuple[str, str | None]]:
        """The encoded variables that this column stands for, as (feature, level)."""
        return {"value": [(self.feature, None)], "missing": [(self.feature, MISSING_LEVEL)], "level": [(self.feature, x) for x in self.levels]}[self.kind]

    def binned(self, values: pa.Array) -> np.ndarray:
        if self.kind == "level":
            at = values.fill_null(MISSING_LEVEL) if MISSING_LEVEL in self.levels else values
            return pc.index_in(at, pa.array(self.levels, pa.string())).fill_null(len(self.levels)).to_numpy(zero_copy_only=False).astype(np.uint16)
        numbers = values.cast(pa.float64()).to_numpy(zero_copy_only=False)
        if self.kind == "missing":
            return np.isnan(numbers).astype(np.uint16)
        return np.searchsorted(self.edges, np.where(np.isnan(numbers), self.fill, numbers)).astype(np.uint16)


@dataclass(frozen=True)
class Wanted:
    """A model to grow: its variables, by place, and the groups of rows it learns from."""

    variables: tuple[int, ...]
    groups: tuple[int, ...] = (0,)


def learn_variables(train: DataFrame, roles: FeatureRoles) -> list[Variable]:
    """The variables of training rows: fill values, bin edges and levels.  All of it is feature-sized."""
    out = []
    num, cat = list(roles.numerical), list(roles.categorical)
    if num:
        clean = [F.when(~F.isnan(v), v) for v in (F.col(quote(f)).cast("double") for f in num)]
        shares = [i / BINS for i in range(1, BINS)]
        edges = train.agg(*[F.percentile_approx(v, shares, 10_000).alias(f"q{i}") for i, v in enumerate(clean)]).first()
        filled = {r.feature: r for r in numeric_imputation_values(train, num).collect()}
        for i, f in enumerate(num):
            out.append(Variable(f, "value", tuple(sorted(set(edges[i] or []))), float(filled[f].fill_value)))
            if filled[f].missing_rows:
                out.append(Variable(f, "missing"))
    if cat:
        levels: dict[str, list[str]] = {f: [] for f in cat}
        for r in long_values(train, cat).select("feature", F.coalesce("value", F.lit(MISSING_LEVEL)).alias("level")).distinct().collect():
            levels[r.feature].append(r.level)
        out += [Variable(f, "level", levels=tuple(sorted(levels[f]))) for f in cat]
    return out


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Trees:
    """The trees of some models: arrays of model, tree and node.

    Node ``n`` has the children ``2 n + 1`` and ``2 n + 2``.  ``variable`` is -1 where a node isn't
    split; rows whose bin is above the cut, or equal to it for levels and gaps, go to the second child.
    """

    variable: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, models: int, trees: int, depth: int) -> Trees:
        shape = (models, trees, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.int32), np.zeros(shape), np.zeros(shape))

    def of(self, models) -> Trees:
        return Trees(*(x[models] for x in (self.variable, self.cut, self.gain, self.value)))

    def packed(self) -> bytes:
        return b"".join(x.tobytes() for x in (self.variable, self.cut, self.gain, self.value))

    @classmethod
    def unpacked(cls, raw: bytes, models: int, trees: int, depth: int) -> Trees:
        shape = (models, trees, 2 ** (depth + 1) - 1)
        ints, n = np.frombuffer(raw, np.int32, 2 * math.prod(shape)), math.prod(shape)
        floats = np.frombuffer(raw, np.float64, 2 * n, 8 * n)
        return cls(*(x.reshape(shape) for x in (ints[:n], ints[n:], floats[:n], floats[n:])))


class Grower:
    """The steps by which models grow, over blocks of binned rows."""

    def __init__(self, variables: list[Variable], wanted: list[Wanted], settings: LearnerSettings):
        self.variables, self.wanted, self.settings = variables, wanted, settings
        self.above = np.array([v.kind == "value" for v in variables])
        self.names = np.array([zlib.crc32(v.feature.encode()) for v in variables], np.uint64)
        self.learns = np.zeros((len(wanted), 1 + max((g for w in wanted for g in w.groups), default=0)), bool)
        for m, w in enumerate(wanted):
            self.learns[m, list(w.groups)] = True

    def users(self, tree: int) -> dict[int, np.ndarray]:
        """For each variable, the models that may split on it in this tree: each model draws its own share of features."""
        draw = _mix(self.names ^ _mix(np.uint64([self.settings.seed, tree])).sum())
        users: dict[int, list[int]] = {}
        for m, w in enumerate(self.wanted):
            mine = np.array(w.variables, int)
            ranks = np.unique(draw[mine])
            last = ranks[max(1, math.ceil(self.settings.feature_sample * len(ranks))) - 1]
            for v in mine[draw[mine] <= last]:
                users.setdefault(int(v), []).append(m)
        return {v: np.array(users[v]) for v in sorted(users)}

    def chosen(self, hashes: np.ndarray, tree: int) -> np.ndarray:
        """Whether this tree's sample has the rows with these hashes."""
        salt = _mix(np.uint64([self.settings.seed + 1, tree])).sum()
        return _mix(hashes ^ salt) < np.uint64(min(int(self.settings.subsample * 2.0**64), 2**64 - 1))

    def slopes(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """The rows' first and second derivatives, as complex numbers."""
        chance = np.exp(-margin)
        chance += 1
        np.divide(1, chance, chance)
        out = np.empty(margin.shape, complex)
        weight = np.where(label > 0, self.settings.positive_weight * EXACT, EXACT)
        for part, x in ((out.real, label - chance), (out.imag, chance * (1 - chance))):
            x *= weight
            np.multiply(np.rint(x, x), 1 / EXACT, part)
        return out

    def drawn(self, block: dict, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that any model learns from in this tree, and their derivatives for every model."""
        chosen, slopes = [], []
        for start in range(0, len(block["hash"]), BLOCK):
            part = slice(start, start + BLOCK)
            learns = self.learning(block["group"][part])
            rows = np.flatnonzero(learns.any(0) & self.chosen(block["hash"][part], tree))
            chosen.append(rows + start)
            slopes.append(self.slopes(block["label"][part].take(rows), block["margin"][:, part].take(rows, 1)) * learns.take(rows, 1))
        return np.concatenate(chosen), np.concatenate(slopes, 1)

    def learning(self, group: np.ndarray) -> np.ndarray:
        """Whether each model learns from the rows of these groups."""
        inside = group < self.learns.shape[1]
        return self.learns.take(np.where(inside, group, 0), 1) & inside

    def combine(self, block: dict) -> dict[tuple[int, ...], np.ndarray]:
        """One column for several variables that the same models use: the number of each row's combination of bins.

        Sums by combination hold the sums of each of the variables, so the rows are read once for all of them.
        """
        most = min(COMBINED, len(block["hash"]) // ROWS_EACH)
        users: dict[int, list[int]] = {}
        for m, w in enumerate(self.wanted):
            for v in w.variables:
                users.setdefault(v, []).append(m)
        sets: list[list[int]] = []
        for v in sorted(users, key=lambda v: (-self.variables[v].bins, v)):
            fits = (s for s in sets if users[s[0]] == users[v] and math.prod(self.variables[x].bins for x in s) * self.variables[v].bins <= most)
            found = next(fits, None)
            if found is None:
                sets.append([v])
            else:
                found.append(v)
        out = {}
        for s in sets:
            column = block["bins"][s[0]].astype(np.uint16)
            for v in s[1:]:
                column = column * np.uint16(self.variables[v].bins) + block["bins"][v]
            out[tuple(s)] = column
        return out

    def add_up(self, columns: dict[tuple[int, ...], np.ndarray], rows: np.ndarray, slopes: np.ndarray, node: np.ndarray | None = None, nodes: int = 1) -> Iterator[tuple[int, np.ndarray]]:
        """For each variable of the combined columns, the derivatives of some rows summed by node and bin."""
        for s, column in columns.items():
            size = math.prod(self.variables[v].bins for v in s)
            sums = np.zeros(nodes * size, complex)
            for start in range(0, len(rows), BLOCK):
                cell = column.take(rows[start : start + BLOCK]).astype(np.intp)
                if node is not None:
                    cell += node[start : start + BLOCK] * size
                np.add.at(sums, cell, slopes[start : start + BLOCK])
            for v in s:
                sums = sums.reshape(nodes, self.variables[v].bins, -1)
                yield v, sums @ np.ones(sums.shape[2])
                sums = sums.sum(1)

    def sums(self, block: dict, rows: np.ndarray, slopes: np.ndarray, users: dict[int, np.ndarray], at: np.ndarray, level: int) -> dict[int, np.ndarray]:
        """Per variable, derivatives summed by (derivative, model, node of this level, bin)."""
        first = 2**level - 1
        out = {v: np.empty((2, len(models), 2**level, self.variables[v].bins)) for v, models in users.items()}
        for m in range(len(self.wanted)):
            mine = {v: int(np.flatnonzero(models == m)[0]) for v, models in users.items() if m in models}
            here = np.flatnonzero((at[m] >= first) & (slopes[m] != 0))  # rows at rest in a higher node count nowhere
            columns = {s: c for s, c in block["combined"].items() if not mine.keys().isdisjoint(s)}
            for v, s in self.add_up(columns, rows[here], slopes[m, here], at[m, here].astype(np.intp) - first, 2**level):
                if v in mine:
                    out[v][0, mine[v]], out[v][1, mine[v]] = s.real, s.imag
        return out

    def best_cut(self, v: int, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """The variable's best split of each model's nodes: gain, cut, and the derivatives of all rows and of the second child's."""
        total = sums.sum(-1)
        kind = self.variables[v].kind
        second = total[..., None] - sums.cumsum(-1) if kind == "value" else sums
        first = total[..., None] - second
        allowed = (first[1] >= LEAST_HESSIAN) & (second[1] >= LEAST_HESSIAN)
        if kind == "missing":
            allowed[..., 0] = False
        gain = first[0] ** 2 / (first[1] + PENALTY) + second[0] ** 2 / (second[1] + PENALTY) - (total[0] ** 2 / (total[1] + PENALTY))[..., None]
        gain = np.where(allowed, gain, 0.0)
        cut = gain.argmax(-1)
        pick = lambda x: np.take_along_axis(x, cut[..., None], -1)[..., 0]
        return pick(gain), cut, total, np.stack([pick(second[0]), pick(second[1])])

    def split(self, trees: Trees, tree: int, level: int, cuts: Iterator[tuple[int, np.ndarray, tuple]]) -> None:
        """Split the nodes of a level by the best of all variables' cuts, given as (variable, models, cut)."""
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        shape = (len(self.wanted), 2**level)
        best, total, second = np.full(shape, 1e-9), np.zeros((2, *shape)), np.zeros((2, *shape))
        for v, models, (gain, cut, all_rows, other) in cuts:
            total[:, models] = all_rows
            better = gain > best[models]
            m, n = models[np.nonzero(better)[0]], np.nonzero(better)[1]
            best[m, n], second[:, m, n] = gain[better], other[:, better]
            trees.variable[m, tree, nodes.start + n], trees.cut[m, tree, nodes.start + n] = v, cut[better]
            trees.gain[m, tree, nodes.start + n] = gain[better]
        step = lambda s: self.settings.learning_rate * s[0] / (s[1] + PENALTY)
        if level == 0:
            trees.value[:, tree, 0] = step(total)[:, 0]
        m, n = np.nonzero(trees.variable[:, tree, nodes] >= 0)
        child = 2 * (nodes.start + n) + 1
        trees.value[m, tree, child], trees.value[m, tree, child + 1] = step(total - second)[m, n], step(second)[m, n]

    def second(self, bins: dict[int, np.ndarray], trees: Trees, m: int, tree: int, n: int, rows: np.ndarray | None = None) -> np.ndarray:
        """Whether rows go to the second child of a node."""
        v, cut = int(trees.variable[m, tree, n]), int(trees.cut[m, tree, n])  # plain integers keep the comparison as narrow as the bins
        own = bins[v] if rows is None else bins[v].take(rows)
        return own > cut if self.above[v] else own == cut

    def descend(self, bins: dict[int, np.ndarray], trees: Trees, tree: int, level: int, at: np.ndarray) -> None:
        """Move the rows in a level's nodes one node down in each model's tree, unless their node isn't split."""
        for m, n in zip(*np.nonzero(trees.variable[:, tree, 2**level - 1 : 2 ** (level + 1) - 1] >= 0)):
            n = int(n) + 2**level - 1
            other = self.second(bins, trees, m, tree, n).view(np.uint8)
            step = other + at.dtype.type(n + 1)
            step *= (at[m] == n).view(np.uint8)
            at[m] += step

    def roots(self, shape: tuple[int, ...]) -> np.ndarray:
        """The root's number for every model and row, as a type that holds all node numbers."""
        return np.zeros(shape, np.uint8 if self.settings.max_depth < 7 else np.int32)

    def add(self, block: dict, trees: Trees, tree: int) -> None:
        """Add a finished tree to the rows' margins."""
        for start in range(0, block["margin"].shape[1], BLOCK):
            margins = block["margin"][:, start : start + BLOCK]
            bins = {v: b[start : start + BLOCK] for v, b in block["bins"].items()}
            at = self.roots(margins.shape)
            for level in range(self.settings.max_depth):
                self.descend(bins, trees, tree, level, at)
            for margin, value, node in zip(margins, trees.value[:, tree], at):
                margin += value.take(node)

    def grow(self, block: dict) -> Trees:
        """Grow the only wanted model to the end over rows that are at hand; puts the rows it learns from first and leaves all margins in the block.

        Of two children only the one with fewer rows is summed; the other has the rest of their parent's sums.
        """
        trees = Trees.empty(1, self.settings.trees, self.settings.max_depth)
        learns = self.learning(block["group"])[0]
        order, count = np.argsort(~learns, kind="stable"), int(learns.sum())
        for name in ("hash", "label", "group"):
            block[name] = block[name].take(order)
        for v, b in block["bins"].items():
            block["bins"][v] = b.take(order)
        block["margin"] = np.zeros((1, len(order)))
        columns = self.combine({"hash": block["hash"][:count], "bins": {v: b[:count] for v, b in block["bins"].items()}})
        cells, slopes = Cells(self.variables, sorted(self.wanted[0].variables)), np.empty(count, complex)
        for tree in range(self.settings.trees):
            users = self.users(tree)
            used = {s: c for s, c in columns.items() if not users.keys().isdisjoint(s)}
            usable = np.isin(cells.variable, list(users))

            def summed(rows: np.ndarray) -> np.ndarray:
                out = np.zeros(len(cells.variable), complex)
                for v, s in self.add_up(used, rows, slopes.take(rows)):
                    out[cells.places[v]] = s[0]
                return out

            drawn = []
            for start in range(0, count, BLOCK):
                part = slice(start, min(start + BLOCK, count))
                slopes[part] = self.slopes(block["label"][part], block["margin"][0, part])
                drawn.append(np.flatnonzero(self.chosen(block["hash"][part], tree)) + start)
            rows = {0: np.concatenate(drawn or [np.zeros(0, np.intp)])}
            here = summed(rows[0])[None]
            for level in range(self.settings.max_depth):
                self.split(trees, tree, level, cells.best_cuts(here, usable))
                if level + 1 == self.settings.max_depth:
                    break
                below = np.zeros((2 * len(here), here.shape[1]), complex)
                parents, rows = rows, {}
                for n, inside in parents.items():
                    node = 2**level - 1 + n
                    if trees.variable[0, tree, node] < 0:
                        continue
                    other = self.second(block["bins"], trees, 0, tree, node, inside)
                    children = [inside.take(np.flatnonzero(~other)), inside.take(np.flatnonzero(other))]
                    rows[2 * n], rows[2 * n + 1] = children
                    few = int(len(children[1]) < len(children[0]))
                    below[2 * n + few] = summed(children[few])
                    below[2 * n + 1 - few] = here[n] - below[2 * n + few]
                here = below
            self.add(block, trees, tree)
        return trees


class Cells:
    """The bins of a model's variables side by side, so that all cuts are compared at once."""

    def __init__(self, variables: list[Variable], own: list[int]):
        ends = np.cumsum([0, *(variables[v].bins for v in own)])
        self.places = {v: slice(int(a), int(b)) for v, a, b in zip(own, ends, ends[1:])}
        self.variable = np.repeat(own, np.diff(ends))
        self.bin = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
        self.cut = np.array([variables[v].kind != "missing" for v in own])[np.searchsorted(own, self.variable)] | (self.bin > 0)
        values = [self.places[v] for v in own if variables[v].kind == "value"]
        #: the cells of each numerical variable in a row, filled up with a cell after the last
        self.ordered = np.full((len(values), max((p.stop - p.start for p in values), default=0)), ends[-1])
        for row, p in zip(self.ordered, values):
            row[: p.stop - p.start] = np.arange(p.start, p.stop)

    def best_cuts(self, sums: np.ndarray, usable: np.ndarray) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """The best cuts of each node, by variable as ``Grower.split`` takes them, from sums by node and cell."""
        total = sums[:, self.places[self.variable[usable.argmax()]]].sum(-1)
        second = np.append(sums, np.zeros((len(sums), 1)), 1)
        second[:, self.ordered] = total[:, None, None] - second[:, self.ordered].cumsum(-1)
        second = second[:, :-1]
        first = total[:, None] - second
        gain = first.real**2 / (first.imag + PENALTY) + second.real**2 / (second.imag + PENALTY) - (total.real**2 / (total.imag + PENALTY))[:, None]
        gain[~(usable & self.cut & (first.imag >= LEAST_HESSIAN) & (second.imag >= LEAST_HESSIAN))] = 0
        best, nodes = gain.argmax(1), np.arange(len(sums))
        parts = lambda x: np.stack([x.real, x.imag])[:, None]
        for v in np.unique(self.variable[best]):
            yield int(v), np.array([0]), (np.where(self.variable[best] == v, gain[nodes, best], 0)[None], self.bin[best][None], parts(total), parts(second[nodes, best]))


_BLOCK = "hash binary, label binary, `group` binary, bins binary"
_BLOCK_COLUMNS = ("hash", "label", "group", "bins")
_TYPES = {"hash": np.uint64, "label": np.float64, "group": np.int32, "bins": np.uint16, "margin": np.float64}
_SCORED = "model int, trees binary, label binary, `group` binary, margin binary"


def _schema(*columns: str) -> pa.Schema:
    return pa.schema([(c, pa.int32() if c == "model" else pa.binary()) for c in columns])


def _unpacked(row, variables: Iterable[int] | None = None) -> dict:
    """A block's arrays, without margins; ``variables`` tells which ones it has, if not all.  Every pass reads them all, so they are kept narrow."""
    block = {name: np.frombuffer(row[name], kind) for name, kind in _TYPES.items() if name != "margin"}
    bins = block["bins"].reshape(-1, len(block["hash"]))
    return block | {"label": block["label"].astype(np.int8), "bins": {v: b.astype(np.uint8) if b.max() < 256 else b.copy() for v, b in zip(variables or range(len(bins)), bins)}}


def _joined(rows: Iterable, variables: Iterable[int] | None = None) -> dict:
    """The arrays of several blocks as one."""
    blocks = [_unpacked(row, variables) for row in rows]
    joined = {c: np.concatenate([b[c] for b in blocks]) for c in ("hash", "label", "group")}
    return joined | {"bins": {v: np.concatenate([b["bins"].pop(v) for b in blocks]) for v in list(blocks[0]["bins"])}}


def _joined_partition(rows: Iterator) -> Iterator[dict]:
    rows = list(rows)
    return iter([_joined(rows)] if rows else [])


def _binning(variables: list[Variable]):
    """Turn rows into blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                places = {f: i for i, f in enumerate(dict.fromkeys(v.feature for v in variables))}
                block = {"hash": rows.column("hash").to_numpy().view(np.uint64), "label": rows.column("label").to_numpy(), "group": rows.column("group").to_numpy(),
                         "bins": np.stack([v.binned(rows.column(f"f{places[v.feature]}")) for v in variables])}
                yield pa.RecordBatch.from_pydict({name: [np.ascontiguousarray(x).astype(_TYPES[name], copy=False).tobytes()] for name, x in block.items()})
    return run


@dataclass
class Binned:
    """Binned rows, cached for many fits: as a table if each task gets a copy of them, else as ``packed`` arrays."""

    blocks: DataFrame
    variables: list[Variable]
    rows: int
    partitions: int
    packed: RDD | None = None

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    def places(self, features) -> tuple[int, ...]:
        """The variables of some features."""
        wanted = set(features)
        return tuple(i for i, v in enumerate(self.variables) if v.feature in wanted)

    def fit(self, roles: FeatureRoles, settings: LearnerSettings = LearnerSettings()) -> FittedModel:
        """One model on the features of ``roles``, with its quality on both datasets."""
        return fit_sets(self, [roles.features], settings)[0]

    def unpersist(self) -> None:
        (self.blocks if self.packed is None else self.packed).unpersist()


def bin_rows(rows: DataFrame, variables: list[Variable], key: str, cells: int, widest: int) -> Binned:
    """Bin labelled rows with a ``group``.

    ``cells`` is the number of variables that all models together read from a row, and ``widest``
    the most that one model reads.
    """
    count = rows.count()
    copied = count * widest <= CELLS
    parts = max(1, math.ceil(count * (len(variables) if copied else cells) / PART))
    if not copied:
        parts = max(parts, rows.sparkSession.sparkContext.defaultParallelism)
    features = list(dict.fromkeys(v.feature for v in variables))
    kinds = {v.feature: "string" if v.kind == "level" else "double" for v in variables}
    blocks = (rows.repartition(parts, quote(key)).sortWithinPartitions(quote(key))
              .select(F.xxhash64(quote(key)).alias("hash"), F.col("label").cast("double").alias("label"), F.col("group").cast("int").alias("group"),
                      *[F.col(quote(f)).cast(kinds[f]).alias(f"f{i}") for i, f in enumerate(features)])
              .mapInArrow(_binning(variables), _BLOCK))
    if copied:
        return Binned(blocks.persist(StorageLevel.MEMORY_AND_DISK), variables, count, parts)
    return Binned(blocks, variables, count, parts, blocks.rdd.mapPartitions(_joined_partition).persist(StorageLevel.MEMORY_AND_DISK_DESER))


@dataclass
class Grown:
    """Grown models and the rows' margins, a row per model and block."""

    trees: Trees
    scored: DataFrame

    def scores(self) -> DataFrame:
        """``model, group, label, score`` for every row and model; the score is the probability of class 1."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    label, group, margin = (np.frombuffer(batch.column(c)[i].as_py(), _TYPES[c]) for c in ("label", "group", "margin"))
                    yield pa.RecordBatch.from_pydict({"model": np.full(len(label), batch.column("model")[i].as_py(), np.int32), "group": group,
                                                      "label": label, "score": 1 / (1 + np.exp(-margin))})
        return self.scored.select("model", "label", "group", "margin").mapInArrow(run, "model int, `group` int, label double, score double")


def bin_datasets(train: DataFrame, valid: DataFrame, roles: FeatureRoles, key: str, models: int = 1) -> Binned:
    """Bin labelled, typed training rows (group 0) and validation rows (group 1) for about ``models`` models at a time.

    Only training rows decide on fill values, bins and levels.
    """
    variables = learn_variables(train, roles)
    columns = [F.col(quote(c)) for c in dict.fromkeys([key, "label", *roles.features])]
    rows = train.select(*columns, F.lit(TRAIN).alias("group")).union(valid.select(*columns, F.lit(VALID).alias("group")))
    return bin_rows(rows, variables, key, models * len(variables), len(variables))


def fit_sets(data: Binned, sets: list, settings: LearnerSettings = LearnerSettings()) -> list[FittedModel]:
    """A model for each set of features, all grown together, with their quality and importance."""
    if not all(sets):
        raise ValueError("no active features to fit")
    grown = grow_together(data, [Wanted(data.places(s)) for s in sets], settings)
    metrics = quality(grown, {TRAIN: "train", VALID: "valid"})
    nothing = dict.fromkeys(("auc_train", "auc_valid", "prauc_train", "prauc_valid"))
    out = []
    for i, features in enumerate(sets):
        model = TreeModel([v for v in data.variables], grown.trees.of([i]))
        roles = FeatureRoles(tuple(v.feature for v in data.variables if v.kind == "level" and v.feature in features),
                             tuple(v.feature for v in data.variables if v.kind == "value" and v.feature in features))
        out.append(FittedModel(model, roles, [n for p in data.places(features) for n in data.variables[p].names],
                               nothing | metrics.get(i, {}), model.importance()))
    return out


def grow_together(data: Binned, wanted: list[Wanted], settings: LearnerSettings = LearnerSettings()) -> Grown:
    """Grow all wanted models over the same binned rows."""
    return (_spread if data.packed is None else _merged)(data, wanted, settings)


def _spread(data: Binned, wanted: list[Wanted], settings: LearnerSettings) -> Grown:
    """Spread the models over the tasks, which each get a copy of the rows with the variables that their models use."""
    spark = data.spark
    variables = data.variables

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bins = np.frombuffer(row["bins"], np.uint16).reshape(len(variables), -1)
                for m, w in enumerate(wanted):
                    yield pa.RecordBatch.from_pylist([row | {"bins": bins[list(w.variables)].tobytes(), "model": m}], _schema("model", *_BLOCK_COLUMNS))

    def run(table: pa.Table) -> pa.Table:
        m = table.column("model")[0].as_py()
        block = _joined(table.to_pylist(), wanted[m].variables)
        packed = Grower(variables, [wanted[m]], settings).grow(block).packed()
        out = []
        for start in range(0, len(block["hash"]), BLOCK):
            part = {c: block[c][..., start : start + BLOCK].astype(_TYPES[c]).tobytes() for c in ("label", "group", "margin")}
            out.append({"model": m, "trees": None if start else packed} | part)
        return pa.Table.from_pylist(out, _schema("model", "trees", "label", "group", "margin"))

    folder = run_folder(spark, "grown")
    copies = data.blocks.mapInArrow(copied, f"model int, {_BLOCK}").repartitionByRange(len(wanted), "model")
    copies.groupBy("model").applyInArrow(run, _SCORED).write.parquet(folder)
    scored = spark.read.schema(_SCORED).parquet(folder)
    raw = {r.model: r.trees for r in scored.where("trees is not null").select("model", "trees").collect()}
    grown = [Trees.unpacked(raw[m], 1, settings.trees, settings.max_depth) for m in range(len(wanted))]
    return Grown(Trees(*(np.concatenate(x) for x in zip(*((t.variable, t.cut, t.gain, t.value) for t in grown)))), scored)


def _merged(data: Binned, wanted: list[Wanted], settings: LearnerSettings) -> Grown:
    """Grow every level of a tree by a pass over all rows, whose sums are merged by variable.

    The rows with their margins stay cached from tree to tree.  A new tree is added to them in
    the first pass of the next one.
    """
    context = data.spark.sparkContext
    models = len(wanted)
    trees = Trees.empty(models, settings.trees, settings.max_depth)
    grower = Grower(data.variables, wanted, settings)
    shared = context.broadcast(grower)

    def advanced(rows: RDD, first: int, last: int) -> RDD:
        """The rows after some more trees; binned rows without margins start at zero."""
        new = Trees(*(x[:, first:last].copy() for x in (trees.variable, trees.cut, trees.gain, trees.value)))

        def run(block: dict) -> dict:
            if "margin" in block:
                block = block | {"margin": block["margin"].copy()}
            else:
                block = block | {"margin": np.zeros((models, len(block["hash"]))), "combined": shared.value.combine(block)}
            for tree in range(last - first):
                shared.value.add(block, new, tree)
            return block
        return rows.map(run)

    def level_sums(tree: int, level: int, now: Trees, users: dict[int, np.ndarray]):
        def run(blocks: Iterator[dict]) -> Iterator[tuple[int, np.ndarray]]:
            sums: dict[int, np.ndarray] = {}
            for block in blocks:
                rows, slopes = shared.value.drawn(block, tree)
                bins = {v: block["bins"][v].take(rows) for v in np.unique(now.variable) if v >= 0}
                at = shared.value.roots(slopes.shape)
                for above in range(level):
                    shared.value.descend(bins, now, 0, above, at)
                for v, s in shared.value.sums(block, rows, slopes, users, at, level).items():
                    sums[v] = sums[v] + s if v in sums else s
            return iter(sums.items())
        return run

    def best_cuts(parts: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, tuple]]:
        sums: dict[int, np.ndarray] = {}
        for v, s in parts:
            sums[v] = sums[v] + s if v in sums else s
        return ((v, shared.value.best_cut(v, s)) for v, s in sums.items())

    state = None
    for tree in range(settings.trees):
        # now and then the margins start anew from the binned rows, which keeps lineages short without checkpoints
        after = advanced(data.packed, 0, tree) if tree % RESTART == 0 else advanced(state, tree - 1, tree)
        after.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        users = grower.users(tree)
        now = Trees(*(x[:, tree : tree + 1] for x in (trees.variable, trees.cut, trees.gain, trees.value)))
        cells = sum(len(m) * data.variables[v].bins for v, m in users.items()) * 2**settings.max_depth
        tasks = min(len(users), data.partitions, math.ceil(cells / MERGED))
        small = cells * data.partitions <= MERGED
        for level in range(settings.max_depth):
            parts = after.mapPartitions(level_sums(tree, level, now, users))
            cuts = dict(best_cuts(parts.collect()) if small else parts.partitionBy(tasks, int).mapPartitions(best_cuts).collect())
            grower.split(now, 0, level, ((v, users[v], cuts[v]) for v in sorted(cuts)))
        if state is not None:
            state.unpersist()
        state = after

    def scored(block: dict) -> Iterator[tuple]:
        label, group = (bytearray(block[c].astype(_TYPES[c]).tobytes()) for c in ("label", "group"))
        return ((m, None, label, group, bytearray(margin.tobytes())) for m, margin in enumerate(block["margin"]))

    folder = run_folder(data.spark, "grown")
    ended = advanced(state, settings.trees - 1, settings.trees) if state is not None else advanced(data.packed, 0, 0)
    data.spark.createDataFrame(ended.flatMap(scored), _SCORED, verifySchema=False).write.parquet(folder)
    if state is not None:
        state.unpersist()
    shared.unpersist()
    return Grown(trees, data.spark.read.schema(_SCORED).parquet(folder))


@dataclass
class TreeModel:
    """A grown model with the variables of its training rows.  It scores typed rows, so it can be saved and used on new data."""

    variables: list[Variable]
    trees: Trees

    def importance(self) -> list[tuple[str, str, str | None, float]]:
        """Total gain per encoded variable, best first: ``(variable, feature, level, gain)``.

        The indicator of a numerical feature's gaps counts toward the feature.
        """
        gains: dict[tuple[str, str | None], float] = {}
        split = self.trees.variable >= 0
        for v, cut, gain in zip(self.trees.variable[split], self.trees.cut[split], self.trees.gain[split]):
            of = self.variables[v]
            key = (of.feature, of.levels[cut] if of.kind == "level" else None)
            gains[key] = gains.get(key, 0.0) + float(gain)
        return sorted(((variable_name(f, level), f, level, g) for (f, level), g in gains.items()), key=lambda x: (-x[3], x[0]))

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of all rows, and their ``score``: the probability of class 1."""
        used = sorted({self.variables[v].feature for v in np.unique(self.trees.variable) if v >= 0})
        variables, trees = self.variables, self.trees
        needed = [i for i, v in enumerate(variables) if v.feature in used]
        kinds = {variables[i].feature: "string" if variables[i].kind == "level" else "double" for i in needed}
        depth, count = int(math.log2(trees.value.shape[2] + 1)) - 1, trees.value.shape[1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            grower = Grower(variables, [Wanted(())], LearnerSettings(max_depth=depth))
            for batch in batches:
                block = {"bins": {i: variables[i].binned(batch.column(len(keep) + used.index(variables[i].feature))) for i in needed},
                         "margin": np.zeros((1, batch.num_rows))}
                for tree in range(count):
                    grower.add(block, trees, tree)
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(1 / (1 + np.exp(-block["margin"][0])))], [*keep, "score"])

        kept = rows.select(*[F.col(quote(k)) for k in keep])
        given = rows.select(*[F.col(quote(k)) for k in keep], *[F.col(quote(f)).cast(kinds[f]).alias(f"feature {i}") for i, f in enumerate(used)])
        return given.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a Parquet table of one row into a new folder."""
        shape = [self.trees.value.shape[1], int(math.log2(self.trees.value.shape[2] + 1)) - 1]
        row = (json.dumps([asdict(v) for v in self.variables]), bytearray(self.trees.packed()), *shape)
        spark.createDataFrame([row], "variables string, trees binary, count int, depth int").write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        row = spark.read.parquet(folder).first()
        variables = [Variable(v["feature"], v["kind"], tuple(v["edges"]), v["fill"], tuple(v["levels"])) for v in json.loads(row.variables)]
        return cls(variables, Trees.unpacked(bytes(row.trees), 1, row["count"], row.depth))


def quality(grown: Grown, names: dict[int, str]) -> dict[int, dict]:
    """ROC and PR AUC of every model on each named group of rows."""
    out: dict[int, dict] = {}
    for r in binary_metrics(grown.scores(), ["model", "group"], F.col("score"), F.col("label")).collect():
        if r.group in names:
            out.setdefault(r.model, {}).update({f"auc_{names[r.group]}": r.auc, f"prauc_{names[r.group]}": r.pr_auc})
    return out
