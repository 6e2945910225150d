"""A gated recurrent network over word classes, in numpy, that reads many texts side by side.

The output is factored: first the class of the next token, then the token
within its class.  The commonest words have weights of their own in their class.
All others are one class with classes nested in it, whose number and size follow
the vocabulary: a word's weights are the sum of those of its places on each
level, so that every word is predicted from what came before, and the cost of a
token grows with the cube root of the vocabulary.  Training cuts the gradient after a window of steps, but the
state always runs on from the start of a text to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
#: Words with weights of their own, in classes of equal size, the commonest ones first.
CLASSES, CLASS_SIZE = 16, 64
WORDS = CLASSES * CLASS_SIZE
#: Levels of nested classes that hold the other words, and hashed inputs for these words, per class of a level.
LEVELS, INPUTS_PER_CLASS = 3, 4

#: Steps of a window and texts read side by side while training.
STEPS, SIDE_BY_SIDE = 16, 128
#: Texts read side by side, and tokens of a window, while scoring.
READ_SIDE_BY_SIDE, READ_TOKENS = 2048, 2048 * STEPS

Weights = dict[str, np.ndarray]


def shapes(width: int) -> dict[str, tuple[int, ...]]:
    """Shapes of the weights if the other words' levels have ``width`` classes each; the last input starts a text.

    The last row for the classes and for the words of each class applies to every state alike.
    """
    return {
        "inputs": (WORDS + INPUTS_PER_CLASS * width + 1, 3 * HIDDEN),
        "recurrent": (HIDDEN, 3 * HIDDEN),
        "classes": (HIDDEN + 1, CLASSES + 1),
        "words": (CLASSES, HIDDEN + 1, CLASS_SIZE),
        "others": (LEVELS, HIDDEN, width),
    }


def nested_classes(counts: np.ndarray) -> list[np.ndarray]:
    """For each level, the log counts of the members of its classes, a row per class, for other words of these counts."""
    width = 1
    while width**LEVELS < len(counts):
        width += 1
    members, levels = np.zeros(width**LEVELS), []
    members[: len(counts)] = counts
    for _ in range(LEVELS):
        members = members.reshape(-1, width)
        levels.insert(0, np.log(np.maximum(members, 1e-30)).astype(np.float32))
        members = members.sum(axis=1)
    return levels


#: The levels of a vocabulary that has a single other word.
ONE_OTHER = nested_classes(np.ones(1))


def unpacked(flat: np.ndarray, width: int) -> Weights:
    weights, at = {}, 0
    for name, shape in shapes(width).items():
        size = int(np.prod(shape))
        weights[name] = flat[at : at + size].reshape(shape).astype(np.float32)
        at += size
    return weights


def packed(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in shapes(1)])


def untrained(counts: np.ndarray, other: float, width: int = 1) -> Weights:
    """Weights that predict each word by its count, and the other tokens by theirs, whatever came before."""
    rng = np.random.default_rng(5)
    weights = {name: (rng.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes(width).items()}
    for name in ("classes", "words", "others"):
        weights[name] *= 0
    by_class = counts.reshape(CLASSES, CLASS_SIZE)
    weights["words"][:, -1] = np.log(np.maximum(by_class, 1e-3))
    weights["classes"][-1] = np.log([*by_class.sum(axis=1) + 1e-3, other + 1e-3])
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    """The probabilities for each row of ``x``, which is overwritten."""
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[1], np.float32))[:, None]
    return x


def _log_chosen(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-probability of one member for each row of ``x``, which is overwritten."""
    x -= x.max(axis=-1, keepdims=True)
    found = x[np.arange(len(x)), chosen]
    return found - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], np.float32))


def _windows(starts: np.ndarray, side_by_side: int, tokens: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(first positions, texts left at each step, whether the texts begin): windows that keep texts of like length together.

    The longest texts come first, so those left at a step are the first ones of the window.
    A window has more than ``STEPS`` steps where it then holds ``tokens`` tokens at most.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    for first in range(0, len(order), side_by_side):
        texts = order[first : first + side_by_side]
        at, longest = 0, int(sizes[texts[0]])
        while at < longest:
            left = np.searchsorted(-sizes[texts], -np.arange(at, min(at + max(STEPS, tokens // len(texts)), longest)))
            texts = texts[: left[0]]
            yield starts[texts] + at, left, at == 0
            at += len(left)


def _read(weights: Weights, inputs: np.ndarray, starts: np.ndarray, *window: int) -> Iterator[tuple]:
    """Runs over all windows.

    Yields the edges of the window's steps, and a row per token: its position,
    its input, the states before and after the input, what was recalled, and the gates with the fresh state.
    """
    # the logistic function of x is (1 + tanh(x / 2)) / 2
    half = np.repeat(np.array([0.5, 0.5, 1], np.float32), HIDDEN)
    for positions, left, begins in _windows(starts, *window):
        edges = [0, *np.cumsum(left).tolist()]
        at = positions[np.arange(edges[-1]) - np.repeat(edges[:-1], left)] + np.repeat(np.arange(len(left)), left)
        before = inputs[at - 1]
        if begins:
            before[: left[0]] = len(weights["inputs"]) - 1
            state = np.zeros((left[0], HIDDEN), np.float32)
        given, recurrent = weights["inputs"].take(before, axis=0) * half, weights["recurrent"] * half
        recalled = np.empty_like(given)
        earlier, states = np.empty((len(at), HIDDEN), np.float32), np.ones((len(at), HIDDEN + 1), np.float32)
        for start, end in zip(edges, edges[1:], strict=False):
            state = state[: end - start]
            earlier[start:end] = state
            now, from_state = given[start:end], np.matmul(state, recurrent, out=recalled[start:end])
            gates, fresh = now[:, : 2 * HIDDEN], now[:, 2 * HIDDEN :]
            gates += from_state[:, : 2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            fresh += gates[:, HIDDEN:] * from_state[:, 2 * HIDDEN :]
            np.tanh(fresh, out=fresh)
            state = fresh + gates[:, :HIDDEN] * (state - fresh)
            states[start:end, :HIDDEN] = state
        yield edges, at, before, earlier, states, recalled[:, 2 * HIDDEN :], given


def _by_class(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each token's class, the rows in order of their classes, and where each class starts in that order."""
    group = np.minimum(wanted // CLASS_SIZE, CLASSES).astype(np.int8)
    return group, np.argsort(group, kind="stable"), [0, *np.cumsum(np.bincount(group, minlength=CLASSES + 1)).tolist()]


def _of_words(weights: Weights, states: np.ndarray, edges: list[int]) -> np.ndarray:
    """What the words of each row's class weigh, as logs; rows are in order of their classes."""
    x = np.empty((edges[CLASSES], CLASS_SIZE), np.float32)
    for k in range(CLASSES):
        if edges[k] < edges[k + 1]:
            np.matmul(states[edges[k] : edges[k + 1]], weights["words"][k], out=x[edges[k] : edges[k + 1]])
    return x


def _of_others(weights: Weights, levels: list[np.ndarray], states: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, what the members of each word's class weigh, as logs, and which member leads to the word."""
    width = levels[0].shape[1]
    for level, logs in enumerate(levels):
        above, member = np.divmod(others // width ** (LEVELS - 1 - level), width)
        x = states @ weights["others"][level]
        x += logs.take(above, axis=0)
        yield x, member


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, inputs: np.ndarray, starts: np.ndarray, levels: list[np.ndarray] = ONE_OTHER
) -> np.ndarray:
    """The natural log-probability of each text's tokens; those from ``WORDS`` on are the other words, in the order of ``levels``."""
    logs = np.zeros(len(tokens) + 1)
    for _, at, _, _, states, _, _ in _read(weights, inputs, starts, READ_SIDE_BY_SIDE, READ_TOKENS):
        group, order, edges = _by_class(tokens[at])
        at, states, common = at[order], states[order], edges[CLASSES]
        wanted = tokens[at]
        found = _log_chosen(states @ weights["classes"], group[order])
        found[:common] += _log_chosen(_of_words(weights, states, edges), wanted[:common] % CLASS_SIZE)
        for x, member in _of_others(weights, levels, states[common:, :HIDDEN], wanted[common:] - WORDS):
            found[common:] += _log_chosen(x, member)
        logs[at] = found
    return np.add.reduceat(logs, starts[:-1]) * (np.diff(starts) > 0)


def train(
    weights: Weights, tokens: np.ndarray, inputs: np.ndarray, starts: np.ndarray, levels: list[np.ndarray] = ONE_OTHER, rate: float = 0.03
) -> Weights:
    """The weights after one pass over the texts, by gradients of one window each and AdaGrad steps."""
    weights = {name: w.copy() for name, w in weights.items()}
    seen = {name: np.full_like(w, 1e-4) for name, w in weights.items()}
    for steps, at, before, earlier, states, recalled, given in _read(weights, inputs, starts, SIDE_BY_SIDE):
        n, slope = len(at), {name: np.zeros_like(weights[name]) for name in ("words", "others")}
        group, order, edges = _by_class(tokens[at])
        wanted, states, common = tokens[at[order]], states[order], edges[CLASSES]
        error = _softmax(states @ weights["classes"])
        error[np.arange(n), group[order]] -= 1
        slope["classes"] = states.T @ error
        by_class = error @ weights["classes"][:HIDDEN].T
        error = _softmax(_of_words(weights, states, edges))
        error[np.arange(common), wanted[:common] % CLASS_SIZE] -= 1
        for k in range(CLASSES):
            if edges[k] < edges[k + 1]:
                rows = slice(edges[k], edges[k + 1])
                np.matmul(states[rows].T, error[rows], out=slope["words"][k])
                by_class[rows] += error[rows] @ weights["words"][k, :HIDDEN].T
        of = states[common:, :HIDDEN]
        for level, (error, member) in enumerate(_of_others(weights, levels, of, wanted[common:] - WORDS)):
            _softmax(error)[np.arange(n - common), member] -= 1
            slope["others"][level] = of.T @ error
            by_class[common:] += error @ weights["others"][level].T
        back = np.empty_like(by_class)
        back[order] = by_class

        keep, reset, fresh = np.split(given, 3, axis=1)
        to_fresh = (1 - keep) * (1 - fresh * fresh)
        to_state = np.stack([(earlier - fresh) * keep * (1 - keep), to_fresh * recalled * reset * (1 - reset), to_fresh * reset], axis=1)
        flat, later = to_state.reshape(n, -1), np.zeros((0, HIDDEN), np.float32)
        for start, end in zip(steps[-2::-1], steps[:0:-1], strict=True):
            back[start : start + len(later)] += later
            to_state[start:end] *= back[start:end, None]
            later = back[start:end] * keep[start:end] + flat[start:end] @ weights["recurrent"].T
        slope["recurrent"] = earlier.T @ flat
        flat[:, 2 * HIDDEN :] = back * to_fresh
        changed, places = np.unique(before, return_inverse=True)
        places = places[:, None] * flat.shape[1] + np.arange(flat.shape[1])
        slope["inputs"] = np.bincount(places.ravel(), flat.ravel()).reshape(len(changed), -1).astype(np.float32)
        for name, w in weights.items():
            # inputs that the window lacks have no slope
            rows = changed if name == "inputs" else slice(None)
            step_size = slope[name] / n
            seen[name][rows] += step_size * step_size
            w[rows] -= rate * step_size / np.sqrt(seen[name][rows])
    return weights
