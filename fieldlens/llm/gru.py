"""A small gated recurrent word model in numpy with a binary tree of words as output.

A word is predicted by the turns on the way from the tree's root to its leaf, so
the work for one word grows with the logarithm of the vocabulary.  The tree is a
Huffman tree: frequent words have short ways.

Texts run side by side in streams.  The state of a text is carried from window
to window, so its likelihood covers the whole text; gradients end at the
window's edge (truncated backpropagation through time).
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

WIDTH = 8  # recurrent units, and numbers that describe a preceding word
WORDS = 1 << 17  # known words; the number after them stands for all others
REST = WORDS
STREAMS = 512
WINDOW = 24  # steps that gradients reach back
SCORED = 64  # steps scored at once
RATE = 0.01


class Gru(NamedTuple):
    """Weights, and the tree of words.  ``words`` describes each word as a preceding
    one, with one row more for the beginning of a text."""

    words: np.ndarray  # (WORDS + 2) x WIDTH
    inputs: np.ndarray  # WIDTH x 3 WIDTH
    state: np.ndarray  # WIDTH x 3 WIDTH
    turns: np.ndarray  # WORDS x WIDTH, by inner node
    bias: np.ndarray  # WORDS
    above: np.ndarray  # by leaf, then by inner node: 2 x the node above + the side, -1 for the root
    depth: np.ndarray  # by leaf

    def weights(self) -> tuple[np.ndarray, ...]:
        return self[:5]

    def copy(self) -> Gru:
        """A model that can be trained without changing this one."""
        return Gru(*(w.copy() for w in self.weights()), self.above, self.depth)


def word_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``above`` and ``depth`` of the Huffman tree of ``counts``, and the share of side 1 by node."""
    leaves = len(counts)
    order = np.argsort(counts, kind="stable").tolist()
    size = [*counts.tolist(), *[0.0] * (leaves - 1)]
    above = np.full(2 * leaves - 1, -1, np.int32)
    share = np.zeros(leaves - 1)
    leaf, inner = 0, leaves  # the smallest of either kind without a node above
    for node in range(leaves, 2 * leaves - 1):
        pair = []
        for _ in (0, 1):
            if leaf < leaves and (inner == node or size[order[leaf]] <= size[inner]):
                pair.append(order[leaf])
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        size[node] = size[pair[0]] + size[pair[1]]
        share[node - leaves] = size[pair[1]] / size[node]
        above[pair[0]], above[pair[1]] = 2 * (node - leaves), 2 * (node - leaves) + 1
    depth = np.zeros(2 * leaves - 1, np.int32)
    for node in range(2 * leaves - 3, leaves - 1, -1):
        depth[node] = depth[leaves + (above[node] >> 1)] + 1
    return above, depth[leaves + (above[:leaves] >> 1)] + 1, share


def start_model(counts: np.ndarray, rest: int, seed: int = 0) -> Gru:
    """Weights that reproduce the word frequencies before any context is learned.

    ``counts`` has the counts of the known words by number, ``rest`` of all others.
    """
    draw = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return draw.normal(0, 0.1, shape).astype(np.float32)

    each = np.full(WORDS + 1, 1e-3)
    each[:len(counts)] += counts
    each[REST] += rest
    above, depth, share = word_tree(each)
    return Gru(small(WORDS + 2, WIDTH), small(WIDTH, 3 * WIDTH), small(WIDTH, 3 * WIDTH),
               np.zeros((WORDS, WIDTH), np.float32),
               np.log(share / (1 - share)).astype(np.float32), above, depth)


def streams(first: np.ndarray, count: int = STREAMS) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out in parallel streams, the longest first.

    ``first`` holds the first word of each text and the end of the last.
    Returns, by step and stream, the index of the word (-1: none) and whether
    a text begins there.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    if not len(order):
        return np.full((0, 1), -1), np.zeros((0, 1), bool)
    count = int(min(count, max(1, size.sum() // size.max())))
    load = [(0, s) for s in range(count)]
    places = []
    for text in order:
        at, s = heapq.heappop(load)
        places.append((text, at, s))
        heapq.heappush(load, (at + int(size[text]), s))
    word = np.full((max(load)[0], count), -1, np.int32)
    begins = np.zeros(word.shape, bool)
    for text, at, s in places:
        word[at:at + size[text], s] = np.arange(first[text], first[text + 1])
        begins[at, s] = True
    return word, begins


def power(x: np.ndarray) -> np.ndarray:
    """A positive stand-in for exp, (1 + x / 256) ** 256, several times as fast.

    Divided by their sum, its values are a distribution like any others.
    """
    x = np.maximum(x, -64) * np.float32(1 / 256)
    x += 1
    for _ in range(8):
        x *= x
    return x


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sum of the values of each."""
    order = np.argsort(rows)
    rows = rows[order]
    edge = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[edge], np.add.reduceat(values.take(order, 0), edge)


def _put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, each row moved as one item, which numpy does much faster."""
    if table.ndim > 1:
        row = np.dtype((np.void, table.itemsize * table.shape[1]))
        table, values = table.view(row)[:, 0], np.ascontiguousarray(values).view(row)[:, 0]
    table[rows] = values


def _outputs(net: Gru, states: np.ndarray, target: np.ndarray, train: bool):
    """Log-likelihood of each target; to ``train`` instead the gradients by state and by node,
    the latter with that of the bias as last column."""
    order = np.argsort(-net.depth[target])
    s, at = states.take(order, 0), net.above.take(target[order])
    going = len(order) - np.cumsum(np.bincount(net.depth[target]))  # longer ways than 0, 1, 2...
    like, back = np.zeros(len(s), np.float32), np.zeros_like(s)
    nodes, by_node, done = np.empty(going[:-1].sum(), np.int32), None, 0
    if train:
        by_node = np.empty((len(nodes), WIDTH + 1), np.float32)
    for n in going[:-1]:
        node, side = at[:n] >> 1, (at[:n] & 1).astype(np.float32)
        w = net.turns.take(node, 0)
        turn = np.einsum("ij,ij->i", s[:n], w)
        turn += net.bias.take(node)
        np.negative(turn, out=turn)
        np.minimum(np.maximum(turn, -30, out=turn), 30, out=turn)
        other = np.exp(turn, out=turn)
        if train:
            other += 1
            wrong = np.divide(1, other, out=other)
            wrong -= side
            w *= wrong[:, None]
            back[:n] += w
            nodes[done:done + n] = node
            np.multiply(s[:n], wrong[:, None], out=by_node[done:done + n, :WIDTH])
            by_node[done:done + n, WIDTH] = wrong
            done += n
        else:
            taken = side + (1 - side) * other
            other += 1
            taken /= other
            like[:n] += np.log(taken, out=taken)
        at = net.above.take(WORDS + 1 + node)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    if not train:
        return like[place], None, None
    return None, back.take(place, 0), _summed(nodes, by_node)


def run(net: Gru, ids: np.ndarray, first: np.ndarray, train: bool = False) -> np.ndarray:
    """Natural log-likelihood of every word given the text before it.

    With ``train`` the weights of ``net`` are changed in place after every window
    instead, and the likelihoods stay 0.
    """
    place, begins = streams(first)
    like = np.zeros(len(ids), np.float32)
    state = np.zeros((place.shape[1], WIDTH), np.float32)
    before = np.full(place.shape[1], WORDS + 1)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()] if train else []
    length = WINDOW if train else SCORED
    for step, t in enumerate(range(0, len(place), length), 1):
        window = place[t:t + length]
        live = window >= 0
        target = np.where(live, ids[window], 0)
        word = np.concatenate([before[None], target[:-1]])
        word[begins[t:t + length]] = WORDS + 1
        before = target[-1]
        known = net.words.take(word.ravel(), 0)
        inputs = (known @ net.inputs).reshape(*word.shape, 3 * WIDTH)
        kept, states = [], np.empty((*window.shape, WIDTH), np.float32)
        for k, x in enumerate(inputs):
            new = np.flatnonzero(begins[t + k])
            if len(new):
                state = state.copy()
                state[new] = 0
            a = state @ net.state
            gates = 1 / (1 + power(np.minimum(-x[:, :2 * WIDTH] - a[:, :2 * WIDTH], 30)))
            z, r, an = gates[:, :WIDTH], gates[:, WIDTH:], a[:, 2 * WIDTH:]
            n = np.tanh(x[:, 2 * WIDTH:] + r * an)
            if train:
                kept.append((state, z, r, n, an, new))
            state = n + z * (state - n)
            states[k] = state
        there = np.flatnonzero(live)
        rows = target.ravel()[there]
        found, back, by_node = _outputs(net, states.reshape(-1, WIDTH).take(there, 0), rows, train)
        if not train:
            like[window.ravel()[there]] = found
            continue
        down = np.zeros_like(states)
        down.reshape(-1, WIDTH)[there] = back
        later = np.zeros_like(state)
        to_inputs = np.empty((*window.shape, 3 * WIDTH), np.float32)
        to_states = np.empty_like(to_inputs)
        for k in range(len(window) - 1, -1, -1):
            old, z, r, n, an, new = kept[k]
            d = down[k] + later
            dn = d * (1 - z)
            by_input, by_state = to_inputs[k], to_states[k]
            by_input[:, :WIDTH] = dn * z * (old - n)
            dn *= 1 - n * n
            by_input[:, WIDTH:2 * WIDTH] = dn * an * r * (1 - r)
            by_input[:, 2 * WIDTH:] = dn
            by_state[:] = by_input
            by_state[:, 2 * WIDTH:] *= r
            later = d * z + by_state @ net.state.T
            later[new] = 0
        to_inputs = to_inputs.reshape(-1, 3 * WIDTH)
        used, by_word = _summed(word.ravel(), to_inputs @ net.inputs.T)
        node, by_node = by_node
        every = np.arange(WIDTH)
        grads = [(used, by_word), (every, known.T @ to_inputs),
                 (every, np.concatenate([k[0] for k in kept]).T @ to_states.reshape(-1, 3 * WIDTH)),
                 (node, by_node[:, :WIDTH]), (node, by_node[:, WIDTH])]
        for w, (at, g), (m, v) in zip(net.weights(), grads, moments, strict=True):
            g = g / np.float32(max(len(rows), 1))
            mean, square = m.take(at, 0), v.take(at, 0)
            mean += 0.1 * (g - mean)
            g *= g
            g -= square
            g *= 0.01
            square += g
            _put(m, at, mean)
            _put(v, at, square)
            square /= 1 - 0.99 ** step
            np.sqrt(square, out=square)
            square += 1e-6
            mean *= RATE / (1 - 0.9 ** step)
            mean /= square
            _put(w, at, w.take(at, 0) - mean)
    return like
