"""The author gate's recurrence over Arrow batches.

Rows come sorted by group (an author, or an author's posts of one time bucket) and by the gate's order.
Biases are running sums added one post after another, as the exact result depends on it; the remembered
count and oldest time follow from the places of the flags. Only posts with an extreme bias can be
flagged, so only those are visited one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_NEVER = np.iinfo(np.int64).max


@dataclass
class FoldState:
    """State of one group: remembered posts, oldest remembered time (µs), bias, posts seen."""

    count: int = 0
    oldest: int = _NEVER
    bias: float = 0.0
    seen: int = 0


@dataclass
class FoldedPosts:
    """Per post of a batch: its place, the state right after its own update, and the verdict."""

    seq: np.ndarray
    bias: np.ndarray
    count: np.ndarray
    oldest: np.ndarray
    enough: np.ndarray
    fresh: np.ndarray
    extreme: np.ndarray
    flagged: np.ndarray


def _flags(extreme: np.ndarray, first: np.ndarray, group: np.ndarray, states: list[FoldState], created: np.ndarray,
           now: np.ndarray, min_posts: int, horizon: int) -> list[int]:
    """Places of the flagged posts: extreme, enough remembered posts, none of them stale."""
    times, begins, flags, current = created.tolist(), first.tolist(), [], -1
    candidates = np.flatnonzero(extreme)
    for i, g, limit in zip(candidates.tolist(), group[candidates].tolist(), (now[candidates] - horizon).tolist()):
        if g != current:
            current, begin, looked, count, oldest = g, begins[g], begins[g], states[g].count, states[g].oldest
        if count + i - begin + 1 < min_posts:
            continue
        oldest, looked = min(oldest, min(times[looked:i + 1])), i + 1
        if oldest >= limit:
            flags.append(i)
            begin, looked, count, oldest = i + 1, i + 1, 0, _NEVER
    return flags


def fold_groups(first: np.ndarray, states: list[FoldState], created: np.ndarray, now: np.ndarray, scores: np.ndarray,
                min_posts: int, horizon: int, threshold: float, divisor: float) -> FoldedPosts:
    """Fold posts in groups that begin at ``first`` from the groups' states, which move on to their last post."""
    n = len(created)
    ends = np.append(first[1:], n)
    group = np.repeat(np.arange(len(first)), ends - first)
    bias = scores / divisor
    bias[first] = np.array([s.bias for s in states]) + bias[first]
    for a, b in zip(first[ends - first > 1].tolist(), ends[ends - first > 1].tolist()):
        np.add.accumulate(bias[a:b], out=bias[a:b])
    extreme = (bias <= -threshold) | (bias >= threshold)
    flagged = np.zeros(n, bool)
    flagged[_flags(extreme, first, group, states, created, now, min_posts, horizon)] = True

    # A stretch runs from a group's first post or from the post after a flag; remembered posts begin with it.
    opens = np.zeros(n, bool)
    opens[1:] = flagged[:-1]
    opens[first] = True
    begin, stretch = np.flatnonzero(opens), np.cumsum(opens) - 1
    carried_count, carried_oldest = np.zeros(len(begin), np.int64), np.full(len(begin), _NEVER)
    carried_count[stretch[first]] = [s.count for s in states]
    carried_oldest[stretch[first]] = [s.oldest for s in states]
    place = np.arange(n)
    count = place - begin[stretch] + 1 + carried_count[stretch]
    # Ranks that fall from stretch to stretch, so one running minimum serves all of them.
    times, rank = np.unique(created, return_inverse=True)
    lowest = np.minimum.accumulate(rank - stretch * n) + stretch * n
    oldest = np.minimum(times[lowest], carried_oldest[stretch])
    seq = place - first[group] + 1 + np.array([s.seen for s in states])[group]
    for state, last in zip(states, (ends - 1).tolist()):
        state.bias, state.seen = float(bias[last]), int(seq[last])
        state.count, state.oldest = (0, _NEVER) if flagged[last] else (int(count[last]), int(oldest[last]))
    return FoldedPosts(seq, bias, count, oldest, count >= min_posts, oldest >= now - horizon, extreme, flagged)


def _times(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).cast(pa.int64()).to_numpy(zero_copy_only=False)


def post_rows(columns: list[str]) -> Callable:
    """Output of ``fold_batches``: the given columns of every post, and its fold."""
    def rows(posts: pa.RecordBatch, folded: FoldedPosts, first: np.ndarray, before: list[FoldState]) -> pa.RecordBatch:
        results = [folded.seq, folded.bias, folded.count, folded.oldest, folded.enough, folded.fresh, folded.extreme, folded.flagged]
        return pa.RecordBatch.from_arrays([posts.column(c) for c in columns] + [pa.array(r) for r in results],
                                          columns + RESULT_NAMES)

    return rows


RESULT_NAMES = ["gate_seq", "bias", "window_posts", "_window_oldest_us", "enough", "fresh", "extreme", "flagged"]


def border_rows() -> Callable:
    """Output of ``fold_batches``: an author's state before the first post of each of their ``_bucket``s."""
    last = None

    def rows(posts: pa.RecordBatch, folded: FoldedPosts, first: np.ndarray, before: list[FoldState]) -> pa.RecordBatch:
        nonlocal last
        user, bucket = (posts.column(c).to_numpy(zero_copy_only=False) for c in ("user_id", "_bucket"))
        opens = np.append((user[0], bucket[0]) != last, (user[1:] != user[:-1]) | (bucket[1:] != bucket[:-1]))
        last = (user[-1], bucket[-1])
        state = {name: np.empty(len(user), kind) for name, kind in (("count", int), ("oldest", int), ("bias", float), ("seen", int))}
        state["count"][1:] = np.where(folded.flagged, 0, folded.count)[:-1]
        state["oldest"][1:] = np.where(folded.flagged, _NEVER, folded.oldest)[:-1]
        state["bias"][1:], state["seen"][1:] = folded.bias[:-1], folded.seq[:-1]
        for name, values in state.items():
            values[first] = [getattr(s, name) for s in before]
            state[name] = values[opens]
        return pa.RecordBatch.from_arrays(
            [pa.array(user[opens]), pa.array(bucket[opens]), pa.array(state["count"]),
             pa.array(state["oldest"], mask=state["oldest"] == _NEVER), pa.array(state["bias"]), pa.array(state["seen"])],
            ["user_id", "_bucket", "_seed_count", "_seed_oldest", "_seed_bias", "_seed_seen"])

    return rows


def fold_batches(keys: list[str], clock: str, rule, output: Callable) -> Callable:
    """Body for ``mapInArrow`` over rows sorted by ``keys``, seeds first, then the gate's order.

    A seed row (``_seed`` true) sets the state its group starts from and is no post. ``output`` makes, once a
    task, the function from a batch's posts, their fold, the places where groups begin and the states they
    began with to the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, state, result = None, FoldState(), output()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            new = np.zeros(batch.num_rows, bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            new[0] = tuple(c[0] for c in columns) != last_key
            last_key = tuple(c[-1] for c in columns)
            starts = np.unique(np.append(0, np.flatnonzero(new)))
            states = [FoldState() for _ in starts]
            if not new[0]:
                states[0] = state
            posts, first = batch, starts
            if "_seed" in batch.schema.names:
                seed = batch.column("_seed").to_numpy(zero_copy_only=False)
                at = np.flatnonzero(seed)
                saved = batch.select(["_seed_count", "_seed_oldest", "_seed_bias", "_seed_seen"]).take(pa.array(at)).to_pydict()
                for g, count, oldest, bias, seen in zip((np.searchsorted(starts, at, "right") - 1).tolist(), *saved.values()):
                    states[g] = FoldState(count, _NEVER if oldest is None else oldest, bias, seen)
                posts = batch.filter(pa.array(~seed))
                first = starts - np.concatenate([[0], np.cumsum(seed)])[starts]
            state = states[-1]
            filled = np.diff(np.append(first, posts.num_rows)) > 0  # a batch may end with a seed row
            first, states = first[filled], [s for s, some in zip(states, filled) if some]
            if posts.num_rows:
                before = [FoldState(s.count, s.oldest, s.bias, s.seen) for s in states]
                created = _times(posts, "created_at")
                now = created if clock == "created_at" else _times(posts, clock)
                folded = fold_groups(first, states, created, now, posts.column("score").to_numpy(zero_copy_only=False).copy(),
                                     rule.min_posts, rule.horizon_us, rule.threshold, rule.bias_divisor)
                yield result(posts, folded, first, before)

    return run
