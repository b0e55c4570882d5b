"""Relevance between all users who share items, without storing or shuffling a row per pair.

The pairs of users grow with the square of an item's raters, so they are
neither shuffled nor held together.  Users are dealt to the rows and to the
columns of a grid.  A task takes one cell: the ratings of the users of its row
and of its column.  These are all ratings of both, so the relevance of their
pairs is complete there.  It is summed for one user at a time, and only that
user's best neighbors leave the task.  Each rating is copied once to every cell of its row
and column, so the copies grow with the side of the grid, not with its area.

The best neighbors of nearly everyone are among a few very active users.  Where only
the best are asked for, these few are compared with everyone first, in arrays without
gaps.  A user's k-th best relevance to them bounds what is left to do: any other
neighbor must share so many items with the user that it rates one of the user's
less popular items.  Only those who do, and can still reach the bound, are looked
at further.  The result is exact.

Items may offer only some of their raters as neighbors.  The relevance of a user
and an offered one is complete all the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.operators.graph import counted_positions
from corate.session import stored

# Ratings of a user that are summed at a time.
DEFAULT_SPLIT_RATINGS = 50_000

# Raters of an item that one row lists at most, about.
DEFAULT_HOT_RATERS = 100_000

# Ratings of one side of a cell at most, about: a task holds both sides in memory.
CELL_RATINGS = 8_000_000

# Pairs that are summed at a time, about.
_PAIRS_AT_ONCE = 1 << 20

# Users who are compared with everyone first, at most.
MOST_ACTIVE = 256

# Scores of these users at most, gaps included: a task holds them all in memory.
_ACTIVE_SCORES = 1 << 25

# Sums are compared in so many rows of equal length.
STRIDE = 64

_NUMBER_BITS = 32
_OWN, _RATERS, _NOT_OFFERED, _OWN_NAMES, _RATER_NAMES, _FOUND = range(6)
_PAIR_SCHEMA = "user_id string, neighbor_id string, relevance bigint"


@dataclass(frozen=True)
class NumberedRatings:
    """Ratings by number: ``ratings`` (``user, item, score, part, offered``) and ``users`` (``user, user_id, count``).

    ``all_offered`` tells whether every item offers all its raters.
    """

    ratings: DataFrame
    users: DataFrame
    all_offered: bool = True


def numbered_ratings(ratings: DataFrame, hot_raters: int = DEFAULT_HOT_RATERS, max_offered: int | None = None) -> NumberedRatings:
    """The ratings with their users and items numbered in byte order of the ids, users first.

    An item with more than ``hot_raters`` raters has them in several ``part``s.
    With ``max_offered``, an item with more raters offers about so many of them
    as neighbors, chosen by hash so that the choice is repeatable.
    """
    ratings = stored(ratings.select("user_id", "item_id", "score"))
    users = ratings.groupBy("user_id").count().select(F.lit(0).alias("kind"), F.col("user_id").alias("key"), "count")
    items = ratings.groupBy("item_id").count().select(F.lit(1).alias("kind"), F.col("item_id").alias("key"), "count")
    numbered, total = counted_positions(users.unionByName(items), ["kind", "key"])
    if total >= 1 << _NUMBER_BITS - 1:
        raise ValueError(f"{total} users and items are too many to number")
    users = numbered.where(F.col("kind") == 0).select(F.col("key").alias("user_id"), F.col("_pos").alias("user"), "count")
    items = numbered.where(F.col("kind") == 1).select(
        F.col("key").alias("item_id"), F.col("_pos").alias("item"), F.ceil(F.col("count") / hot_raters).alias("parts"), F.col("count").alias("raters")
    )
    part = F.pmod(F.xxhash64("user"), F.col("parts")).cast("int").alias("part")
    # The hash of item and user as a number from 0 to 1.
    draw = F.pmod(F.xxhash64("item", "user"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    offered = (F.lit(True) if max_offered is None else draw * F.col("raters") < max_offered).alias("offered")
    by_number = ratings.join(users, "user_id").join(items, "item_id").select("user", "item", "score", part, offered)
    return NumberedRatings(stored(by_number), users, max_offered is None)


def _rater_lists(ratings: DataFrame, chunks: int, kind: Column) -> DataFrame:
    """``chunk, kind, key, ratings``: each item's raters in a chunk of users, a number with user and score for each."""
    score = F.col("score").cast("bigint").bitwiseAND(F.lit((1 << _NUMBER_BITS) - 1))
    rating = F.shiftleft("user", _NUMBER_BITS).bitwiseOR(score)
    lists = ratings.groupBy(F.pmod("user", F.lit(chunks)).alias("chunk"), kind.alias("kind"), F.col("item").alias("key"), "part")
    return lists.agg(F.collect_list(rating).alias("ratings")).drop("part")


def _names(users: DataFrame, chunks: int, kind: int) -> DataFrame:
    return users.select(F.pmod("user", F.lit(chunks)).alias("chunk"), F.lit(kind).alias("kind"), F.col("user").alias("key"), F.col("user_id").alias("name"), "relevance")


def _grid(own: DataFrame, own_users: DataFrame, raters: DataFrame, rater_users: DataFrame, rows: int, columns: int) -> DataFrame:
    """``cell, kind, key, ratings, name, relevance``: all that each cell needs of the users of its row and its column."""
    kind = F.when(F.col("offered"), _RATERS).otherwise(_NOT_OFFERED)
    along_row = _rater_lists(own, rows, F.lit(_OWN)).unionByName(_names(own_users, rows, _OWN_NAMES), allowMissingColumns=True)
    along_column = _rater_lists(raters, columns, kind).unionByName(_names(rater_users, columns, _RATER_NAMES), allowMissingColumns=True)
    every_column = F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    every_row = F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))
    along_row = along_row.select("*", every_column.alias("other")).withColumn("cell", F.col("chunk") * columns + F.col("other"))
    along_column = along_column.select("*", every_row.alias("other")).withColumn("cell", F.col("other") * columns + F.col("chunk"))
    columns_of = lambda df: df.select(F.col("cell").cast("int").alias("cell"), "kind", "key", "ratings", "name", "relevance")
    return columns_of(along_row).unionByName(columns_of(along_column))


def pair_relevance(
    numbered: NumberedRatings,
    blocks: int,
    max_rating: int,
    k: int | None = None,
    targets: DataFrame | None = None,
    split_ratings: int = DEFAULT_SPLIT_RATINGS,
) -> DataFrame:
    """``user_id, neighbor_id, relevance`` for pairs of distinct users who share an item.

    With ``k``, some pairs of each user, which include its best ``k`` of all.
    With ``targets`` (``user_id``), only their pairs.  The work is dealt to about ``blocks`` tasks.
    """
    everyone = own = numbered.ratings
    unknown = F.lit(None).cast("bigint").alias("relevance")
    users = numbered.users.select("user", "user_id", unknown)
    own_users = users
    if targets is not None:
        own_users = stored(own_users.join(targets.select("user_id").dropna().distinct(), "user_id", "left_semi"))
        own = own.join(own_users.select("user"), "user", "left_semi")
    n_own = own.count()
    n_all, n_items = everyone.agg(F.count(F.lit(1)), F.coalesce(F.max("item") - F.min("item") + 1, F.lit(1))).first()

    found = None
    if k and numbered.all_offered:
        most = max(1, min(MOST_ACTIVE, _ACTIVE_SCORES // n_items))
        active = F.col("user").isin([r["user"] for r in numbered.users.orderBy(F.desc("count"), "user").limit(most).collect()])
        # Every task takes a copy of the active users' ratings, so there are fewer of them.
        rows = max(1, blocks // 3, math.ceil(n_own / CELL_RATINGS))
        best = lambda batches: _active_pairs(batches, k, max_rating)
        cells = _grid(own, own_users, everyone.where(active), users.where(active), rows, 1)
        found = stored(cells.repartitionById(rows, F.col("cell")).mapInArrow(best, f"user bigint, least bigint, {_PAIR_SCHEMA}"))
        least = found.where(F.col("least").isNotNull()).select("user", F.col("least").alias("relevance")).distinct()
        own_users = own_users.drop("relevance").join(least, "user", "left")
        everyone = everyone.where(~active)

    # Few users of one's own are copied rather than everyone's ratings.
    rows = max(1, round(math.sqrt(blocks * n_own / max(1, n_all))), math.ceil(n_own / CELL_RATINGS))
    columns = max(1, blocks // rows, math.ceil(n_all / CELL_RATINGS))
    cells = _grid(own, own_users, everyone, users, rows, columns).withColumn("neighbor", F.lit(None).cast("string"))
    if found is not None:
        # What is found already passes through the cells.
        cell = F.pmod("user", F.lit(rows * columns)).cast("int").alias("cell")
        passing = found.select(cell, F.lit(_FOUND).alias("kind"), F.col("user_id").alias("name"), "relevance", F.col("neighbor_id").alias("neighbor"))
        cells = cells.unionByName(passing, allowMissingColumns=True)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cell_pairs(batches, columns, k, max_rating, split_ratings)

    return cells.repartitionById(rows * columns, F.col("cell")).mapInArrow(pairs, _PAIR_SCHEMA)


def _of_kind(table: pa.Table, kind: int) -> pa.Table:
    return table.filter(pc.equal(table["kind"], kind))


def _by_user(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The user, item and score of every rating in the lists, sorted by user."""
    items, ratings = flat_lists(lists)
    order = np.argsort(ratings >> _NUMBER_BITS, kind="stable")
    items, ratings = items[order], ratings[order]
    return ratings >> _NUMBER_BITS, items, ratings.astype(np.int32)


def _active_pairs(batches: Iterator[pa.RecordBatch], k: int, max_rating: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of the most active users for each user of a row, with ``least``, the last one's relevance.

    ``least`` is null where fewer than ``k`` have a relevance above 0.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    own_names, active_names = (_of_kind(table, x).sort_by("key") for x in (_OWN_NAMES, _RATER_NAMES))
    users, items, own_scores = _by_user(_of_kind(table, _OWN))
    raters, listed, scores = _by_user(_of_kind(table, _RATERS))
    del table, batches
    if not len(users) or not len(raters):
        return
    active, own_numbers = active_names["key"].to_numpy(), own_names["key"].to_numpy()
    known = np.unique(listed)
    users, first = np.unique(users, return_index=True)
    ends = np.append(first[1:], len(items))
    # The smallest numbers that can hold every sum: most of the work is adding them up.
    widest = max_rating + 2 * max(np.abs(x.astype(np.int64)).max() for x in (own_scores, scores))
    dtype = np.int32 if widest * int((ends - first).max()) < 1 << 31 else np.int64
    # The last row is for items that none of them rates.
    given, rates = np.zeros((len(known) + 1, len(active)), np.int32), np.zeros((len(known) + 1, len(active)), bool)
    at = np.searchsorted(known, listed), np.searchsorted(active, raters)
    given[at], rates[at] = scores, True
    rows = np.searchsorted(known, items)
    rows[known[np.minimum(rows, len(known) - 1)] != items] = len(known)

    def agreement(a: int, b: int) -> np.ndarray:
        """Of the ratings from ``a`` to ``b``, with each active user."""
        each = given[rows[a:b]].astype(dtype, copy=False)
        each -= own_scores[a:b, None]
        np.abs(each, out=each)
        np.subtract(max_rating, each, out=each)
        each *= rates[rows[a:b]]
        return each

    step = max(1, (_PAIRS_AT_ONCE >> 2) // len(active))
    begin = 0
    while begin < len(users):
        end = max(begin + 1, int(np.searchsorted(ends, first[begin] + step, "right")))
        some = slice(begin, end)
        a, b = int(first[begin]), int(ends[end - 1])
        if end - begin > 1:
            sums = np.add.reduceat(agreement(a, b), first[some] - a, axis=0, dtype=dtype).astype(np.int64)
        else:
            sums = sum(agreement(x, min(b, x + step)).sum(0, dtype=np.int64) for x in range(a, b, step))[None]
        itself = np.searchsorted(active, users[some])
        own = np.flatnonzero(active[np.minimum(itself, len(active) - 1)] == users[some])
        sums[own, itself[own]] = 0
        best = np.argsort(-sums, axis=1, kind="stable")[:, :k]
        highest = np.take_along_axis(sums, best, 1)
        full = np.full(end - begin, best.shape[1] == k) & (highest[:, -1] > 0)
        found = [(np.repeat(np.flatnonzero(full), k), best[full].ravel(), highest[full].ravel(), np.repeat(highest[full, -1], k))]
        for i in np.flatnonzero(~full):
            # Those who share an item count too, whatever their relevance.
            shares = rates[rows[first[begin + i] : ends[begin + i]]].any(0)
            shares[active == users[begin + i]] = False
            near = np.flatnonzero(shares)
            near = near[np.argsort(-sums[i, near], kind="stable")[:k]]
            found.append((np.full(len(near), i), near, sums[i, near], np.zeros(len(near), np.int64)))
        own, near, relevance, least = (np.concatenate(x) for x in zip(*found))
        named = _named([(np.searchsorted(own_numbers, users[begin + own]), near, relevance)], own_names["name"], active_names["name"].combine_chunks())
        yield pa.RecordBatch.from_arrays(
            [pa.array(users[begin + own]), pa.array(least, mask=least == 0), *named.columns], ["user", "least", *named.schema.names]
        )
        begin = end


def _cell_pairs(batches: Iterator[pa.RecordBatch], columns: int, k: int | None, max_rating: int, split_ratings: int) -> Iterator[pa.RecordBatch]:
    """The pairs of one cell of the grid, from its lists of raters and its names."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = table["cell"][0].as_py() % columns
    for found in _of_kind(table, _FOUND).select(["name", "neighbor", "relevance"]).to_batches():
        yield pa.RecordBatch.from_arrays(found.columns, ["user_id", "neighbor_id", "relevance"])
    own_names, rater_names = (_of_kind(table, x).sort_by("key") for x in (_OWN_NAMES, _RATER_NAMES))
    least = own_names["relevance"].fill_null(0).to_numpy()
    own_numbers, own_names, rater_names = own_names["key"].to_numpy(), own_names["name"], rater_names["name"].combine_chunks()
    users, items, own_scores = _by_user(_of_kind(table, _OWN))
    (listed, raters), (others_listed, others) = (flat_lists(_of_kind(table, x)) for x in (_RATERS, _NOT_OFFERED))
    del table, batches

    offered = listed
    if len(others):
        # Of each item's raters, those that it offers come first.
        offered, listed, raters = np.sort(listed), np.append(listed, others_listed), np.append(raters, others)
        order = np.argsort(listed, kind="stable")
    else:
        order = np.lexsort((raters, listed))
    listed, raters = listed[order], raters[order]
    scores, raters = raters.astype(np.int32), (raters >> _NUMBER_BITS) // columns
    if not len(listed) or not len(users):
        return
    begins, ends = np.searchsorted(listed, items), np.searchsorted(listed, items, "right")
    places = np.searchsorted(own_numbers, users)
    bounded = least[places] > 0
    if bounded.any():
        itself = np.where(own_numbers % columns == column, own_numbers // columns, -1)
        search = _Search(listed, raters, scores, len(rater_names), max_rating)
        for found in search.best(*(x[bounded] for x in (places, items, own_scores, begins, ends)), least, itself, k):
            yield _named([found], own_names, rater_names)
        users, items, own_scores, begins, ends = (x[~bounded] for x in (users, items, own_scores, begins, ends))
        del search
    offers = begins + np.searchsorted(offered, items, "right") - np.searchsorted(offered, items) if len(others) else ends
    users, first = np.unique(users, return_index=True)
    own_scores, scores = own_scores.astype(float), scores.astype(float)
    by_rater = _ByRater(listed, raters, scores, len(rater_names)) if len(others) else None
    found, n = [], 0
    for place, user, a, b in zip(np.searchsorted(own_numbers, users), users.tolist(), first, [*first[1:], len(items)]):
        parts = max(1, int((ends[a:b] - begins[a:b]).sum()) // _PAIRS_AT_ONCE, math.ceil((b - a) / split_ratings))
        shared = [(begins[x], ends[x], own_scores[x]) for x in (slice(y[0], y[-1] + 1) for y in np.array_split(np.arange(a, b), parts))]
        itself = user // columns if user % columns == column else None
        near = candidates = None
        if by_rater:
            candidates = _co_raters(begins[a:b], offers[a:b], raters, itself, len(rater_names))
        if by_rater and by_rater.count(candidates) < (ends[a:b] - begins[a:b]).sum():
            sums = by_rater.relevance(candidates, items[a:b], own_scores[a:b], max_rating)
        else:
            sums = _relevance(shared, raters, scores, len(rater_names), max_rating)
            if by_rater:
                sums = _only(sums, candidates)
        if k:
            near = best_places(sums, itself, k)
        if near is None:
            near = _co_raters(begins[a:b], ends[a:b], raters, itself, len(rater_names)) if candidates is None else candidates
        if k and len(near) > k:
            near = near[np.lexsort((near, -sums[near]))[:k]]
        found.append((np.full(len(near), place), near, sums[near].astype(np.int64)))
        n += len(near)
        if n >= 50_000:
            yield _named(found, own_names, rater_names)
            found, n = [], 0
    if n:
        yield _named(found, own_names, rater_names)


def flat_lists(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The key and the value of every entry of the lists."""
    lengths = [np.diff(c.offsets.to_numpy()) for c in lists["ratings"].chunks]
    values = [c.flatten().to_numpy() for c in lists["ratings"].chunks]
    none = np.empty(0, np.int64)
    return np.repeat(lists["key"].to_numpy(), np.concatenate([none, *lengths])), np.concatenate([none, *values])


def _relevance(shared: list, raters: np.ndarray, scores: np.ndarray, n_raters: int, max_rating: int) -> np.ndarray:
    """One user's relevance to each rater, 0 without a shared item; exact up to 2**53.

    ``shared`` has, for some of the user's items at a time, where their raters
    begin and end, and the user's own scores.
    """
    sums = None
    for begins, ends, own in shared:
        spans = [slice(a, b) for a, b in zip(begins.tolist(), ends.tolist())]
        agreement = np.concatenate([scores[s] for s in spans])
        agreement -= np.repeat(own, ends - begins)
        np.abs(agreement, out=agreement)
        np.subtract(max_rating, agreement, out=agreement)
        # A multiple of the stride, for best_places.
        part = np.bincount(np.concatenate([raters[s] for s in spans]), agreement, -(-n_raters // STRIDE) * STRIDE)
        sums = part if sums is None else sums + part
    return sums


def best_places(sums: np.ndarray, itself: int | None, k: int) -> np.ndarray | None:
    """Places, ascending, that include the ``k`` of the highest sums, or None if these may not all be above 0."""
    if itself is not None:
        sums[itself] = 0
    lanes = sums.reshape(STRIDE, -1)
    highest = lanes.max(axis=0)
    least = np.partition(highest, -k)[-k] if len(highest) >= k else 0
    if least <= 0:
        return None
    near = (np.flatnonzero(highest >= least) + np.arange(STRIDE)[:, None] * lanes.shape[1]).ravel()
    return near[sums[near] >= least]


def _co_raters(begins: np.ndarray, ends: np.ndarray, raters: np.ndarray, itself: int | None, n_raters: int) -> np.ndarray:
    """The other users between the given places of the items' raters, whatever their relevance."""
    seen = np.zeros(n_raters, bool)
    for a, b in zip(begins.tolist(), ends.tolist()):
        seen[raters[a:b]] = True
    if itself is not None:
        seen[itself] = False
    return np.flatnonzero(seen)


def _only(sums: np.ndarray, places: np.ndarray) -> np.ndarray:
    kept = np.zeros_like(sums)
    kept[places] = sums[places]
    return kept


class _ByRater:
    """The ratings of a column by rater: for few candidates it takes less to read all their ratings than all raters of an item."""

    def __init__(self, listed: np.ndarray, raters: np.ndarray, scores: np.ndarray, n_raters: int) -> None:
        order = np.argsort(raters, kind="stable")
        self.items, self.place = np.unique(listed[order], return_inverse=True)
        self.scores = scores[order]
        self.counts = np.bincount(raters, minlength=n_raters)
        self.first = np.cumsum(self.counts) - self.counts
        self.own = np.full(len(self.items), np.nan)

    def count(self, candidates: np.ndarray) -> int:
        return int(self.counts[candidates].sum())

    def relevance(self, candidates: np.ndarray, items: np.ndarray, own_scores: np.ndarray, max_rating: int) -> np.ndarray:
        """A user's relevance to each candidate, 0 for all others."""
        listed = np.isin(items, self.items)
        own = np.searchsorted(self.items, items[listed])
        self.own[own] = own_scores[listed]
        sums = np.zeros(-(-len(self.counts) // STRIDE) * STRIDE)
        for some in np.array_split(candidates, min(max(1, len(candidates)), 1 + self.count(candidates) // _PAIRS_AT_ONCE)) if len(candidates) else ():
            counts = self.counts[some]
            starts = np.cumsum(counts) - counts
            at = np.arange(counts.sum()) + np.repeat(self.first[some] - starts, counts)
            agreement = max_rating - np.abs(self.own[self.place[at]] - self.scores[at])
            sums[some] = np.add.reduceat(np.nan_to_num(agreement, copy=False), starts)
        self.own[own] = np.nan
        return sums


class _Search:
    """Finds the raters of a column whose relevance to a user reaches a bound, for some users at a time.

    A rater of relevance ``least`` shares at least ``least / max_rating`` items with the
    user, and so rates one of the user's less popular items.  The relevance over these
    is summed first; over the popular ones, it is looked up for those who can still reach the bound.
    """

    def __init__(self, listed: np.ndarray, raters: np.ndarray, scores: np.ndarray, n_raters: int, max_rating: int) -> None:
        self.raters, self.scores, self.n_raters, self.max_rating = raters, scores, n_raters, max_rating
        self.keys = listed * n_raters + raters
        self.at_once = max(1, _PAIRS_AT_ONCE // n_raters)
        self.sums = np.zeros(self.at_once * n_raters)

    def best(
        self, places: np.ndarray, items: np.ndarray, own_scores: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: np.ndarray, itself: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Place, rater and relevance of at most ``k`` raters for each user, from the users' ratings with their items' raters."""
        order = np.lexsort((ends - begins, places))
        places, items, own_scores, begins, ends = (x[order] for x in (places, items, own_scores, begins, ends))
        users, first = np.unique(places, return_index=True)
        last = np.append(first[1:], len(items))
        least, itself = least[users], itself[users]
        shared = -(-least // self.max_rating)
        # A few items more than needed leave far fewer raters to look up.
        cut = np.minimum(last, last - shared + 1 + shared // 4)
        bound = np.maximum(1, least - self.max_rating * (last - cut))
        for a in range(0, len(users), self.at_once):
            some = slice(a, a + self.at_once)
            user, near, relevance = self._reaching(first[some], cut[some], own_scores, begins, ends, bound[some])
            others = near != itself[a + user]
            user, near, relevance = user[others], near[others], relevance[others]
            self._look_up(user, near, relevance, cut[some], last[some], items, own_scores)
            enough = relevance >= least[a + user]
            user, near, relevance = user[enough], near[enough], relevance[enough]
            order = np.lexsort((near, -relevance, user))
            user, near, relevance = user[order], near[order], relevance[order]
            first_k = np.arange(len(user)) - np.searchsorted(user, user) < k
            if len(user):
                yield users[a + user[first_k]], near[first_k], relevance[first_k].astype(np.int64)

    def _reaching(self, first: np.ndarray, cut: np.ndarray, own_scores: np.ndarray, begins: np.ndarray, ends: np.ndarray, bound: np.ndarray) -> tuple:
        """User, rater and sum where the sum over the items from ``first`` to ``cut`` reaches the bound."""
        rows, user = _ranges(first, cut)
        counts = ends[rows] - begins[rows]
        parts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum(), _PAIRS_AT_ONCE), "right")
        seen = []
        for a, b in zip(parts, [*parts[1:], len(rows)]):
            at, row = _ranges(begins[rows[a:b]], ends[rows[a:b]])
            keys = user[a:b][row] * self.n_raters + self.raters[at]
            agreement = self.max_rating - np.abs(self.scores[at] - own_scores[rows[a:b]].astype(float)[row])
            np.add.at(self.sums, keys, agreement)
            seen.append(keys)
            if len(parts) > 1:
                seen = [np.unique(np.concatenate(seen))]
        keys = seen[0] if seen else np.empty(0, np.int64)
        sums = self.sums[keys]
        reaching = sums >= bound[keys // self.n_raters]
        self.sums[keys] = 0
        keys, at = np.unique(keys[reaching], return_index=True)
        return keys // self.n_raters, keys % self.n_raters, sums[reaching][at]

    def _look_up(self, user: np.ndarray, near: np.ndarray, relevance: np.ndarray, cut: np.ndarray, last: np.ndarray, items: np.ndarray, own_scores: np.ndarray) -> None:
        """Adds the relevance over the items from ``cut`` to ``last``."""
        total = np.cumsum((last - cut)[user])
        parts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, _PAIRS_AT_ONCE), "right")
        for a, b in zip(parts, [*parts[1:], len(user)]):
            rows, pair = _ranges(cut[user[a:b]], last[user[a:b]])
            keys = items[rows] * self.n_raters + near[a:b][pair]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rated = np.flatnonzero(self.keys[at] == keys)
            agreement = self.max_rating - np.abs(self.scores[at[rated]] - own_scores[rows[rated]].astype(float))
            relevance[a:b] += np.bincount(pair[rated], agreement, b - a)


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each begin to its end, and which of the ranges each is from."""
    counts = ends - begins
    which = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(which)) + (begins - np.cumsum(counts) + counts)[which], which


def _named(found: list, own_names: pa.ChunkedArray, rater_names: pa.Array) -> pa.RecordBatch:
    places, near, sums = (np.concatenate(x) for x in zip(*found))
    own = own_names.take(pa.array(places)).combine_chunks()
    return pa.RecordBatch.from_arrays([own, rater_names.take(pa.array(near)), pa.array(sums)], ["user_id", "neighbor_id", "relevance"])
