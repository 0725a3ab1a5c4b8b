"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

VOCABULARY = 130  # ASCII, other letters, padding
PAD = 129


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.minimum(codes, 128)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def new_model(tags: int, embed: int = 12, hidden: int = 16, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    model = {"E": rng.normal(0, 0.3, (VOCABULARY, embed)), "U": rng.normal(0, 0.2, (2 * hidden, tags)), "c": np.zeros(tags),
             "A": np.zeros((tags, tags))}
    for way in "fb":
        model[f"W{way}"] = rng.normal(0, 1 / np.sqrt(embed + hidden), (embed + hidden, 4 * hidden))
        model[f"d{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # gates: in, forget, out, new
    return model


def _lstm(inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States of steps x batch x embed inputs, and what the way back needs."""
    steps, batch, embed = inputs.shape
    h = len(bias) // 4
    given = inputs @ weights[:embed] + bias
    states, cells, gates = np.zeros((steps + 1, batch, h)), np.zeros((steps + 1, batch, h)), np.empty((steps, batch, 4 * h))
    for t in range(steps):
        z = given[t] + states[t - 1 if t else steps] @ weights[embed:]
        z[:, : 3 * h] = sigmoid(z[:, : 3 * h])
        z[:, 3 * h :] = np.tanh(z[:, 3 * h :])
        gates[t] = z
        cells[t] = z[:, h : 2 * h] * cells[t - 1 if t else steps] + z[:, :h] * z[:, 3 * h :]
        states[t] = z[:, 2 * h : 3 * h] * np.tanh(cells[t])
    return states[:steps], (inputs, cells, gates, states)


def _lstm_back(slope: np.ndarray, kept: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inputs, cells, gates, states = kept
    steps, batch, h = slope.shape
    embed = inputs.shape[2]
    dz, dh, dc = np.empty_like(gates), np.zeros((batch, h)), np.zeros((batch, h))
    for t in reversed(range(steps)):
        i, f, o, g = np.split(gates[t], 4, axis=1)
        squashed = np.tanh(cells[t])
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed**2)
        before = cells[t - 1 if t else steps]
        dz[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
        dh, dc = dz[t] @ weights[embed:].T, dc * f
    last = np.concatenate([np.zeros((1, batch, h)), states[: steps - 1]])
    flat = dz.reshape(-1, 4 * h)
    dw = np.vstack([inputs.reshape(-1, embed).T @ flat, last.reshape(-1, h).T @ flat])
    return dz @ weights[:embed].T, dw, flat.sum(0)


def emissions(model: dict, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Scores of each tag, steps x batch x tags, for batch x steps characters."""
    inputs = model["E"][codes.T]
    ahead, kept_f = _lstm(inputs, model["Wf"], model["df"])
    back, kept_b = _lstm(inputs[::-1], model["Wb"], model["db"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ model["U"] + model["c"], (states, kept_f, kept_b)


def _loss_slopes(scores: np.ndarray, moves: np.ndarray, truth: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log-likelihood of the tag paths ``truth`` (steps x batch), with slopes for scores and moves."""
    steps, batch, tags = scores.shape
    top = scores.max(axis=2, keepdims=True)
    local, step = np.exp(scores - top), np.exp(moves)
    ahead, behind, norms = np.empty_like(local), np.ones_like(local), np.empty((steps, batch, 1))
    for t in range(steps):
        ahead[t] = local[t] * (ahead[t - 1] @ step if t else 1.0)
        norms[t] = ahead[t].sum(axis=1, keepdims=True)
        ahead[t] /= norms[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = (behind[t + 1] * local[t + 1]) @ step.T / norms[t + 1]
    one = np.eye(tags)[truth]
    chosen = (scores * one).sum() + moves[truth[:-1], truth[1:]].sum()
    loss = np.log(norms).sum() + top.sum() - chosen
    pairs = np.einsum("tbi,tbj->ij", ahead[:-1], behind[1:] * local[1:] / norms[1:]) * step
    return loss / batch, (ahead * behind - one) / batch, (pairs - np.einsum("tbi,tbj->ij", one[:-1], one[1:])) / batch


def slopes(model: dict, codes: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Loss on a batch and its slope for every parameter."""
    scores, (states, kept_f, kept_b) = emissions(model, codes)
    loss, on_scores, on_moves = _loss_slopes(scores, model["A"], truth.T)
    h = states.shape[2] // 2
    on_states = on_scores @ model["U"].T
    in_f, wf, df = _lstm_back(on_states[..., :h], kept_f, model["Wf"])
    in_b, wb, db = _lstm_back(on_states[::-1, :, h:], kept_b, model["Wb"])
    on_inputs = in_f + in_b[::-1]
    embed = np.zeros_like(model["E"])
    np.add.at(embed, codes.T, on_inputs)
    return loss, {"E": embed, "U": np.einsum("tbh,tbk->hk", states, on_scores), "c": on_scores.sum((0, 1)), "A": on_moves,
                  "Wf": wf, "df": df, "Wb": wb, "db": db}


def train(codes: np.ndarray, truth: np.ndarray, tags: int, rounds: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> dict:
    """A model fitted with Adam to windows of characters and their tags, both windows x steps."""
    model, rng = new_model(tags, seed=seed), np.random.default_rng(seed)
    mean, square, step = {k: 0.0 for k in model}, {k: 0.0 for k in model}, 0
    for _ in range(rounds):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            part, step = order[at : at + batch], step + 1
            for k, g in slopes(model, codes[part], truth[part])[1].items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model[k] = model[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def decode(model: dict, codes: np.ndarray) -> np.ndarray:
    """The likeliest tag path of each window, windows x steps."""
    scores, _ = emissions(model, codes)
    steps, batch, _ = scores.shape
    best, came = scores[0], np.empty(scores.shape, np.int64)
    for t in range(1, steps):
        ways = best[:, :, None] + model["A"]
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    path = np.empty((batch, steps), np.int64)
    path[:, -1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        path[:, t - 1] = came[t][np.arange(batch), path[:, t]]
    return path
