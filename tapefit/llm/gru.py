"""A small bidirectional gated recurrent network that labels every byte of a window.

Arrays run over (step, feature, window), so each step is a few matrix products over all windows.
Gates and proposals saturate by softsign, x / (1 + |x|). It labels as well as tanh, which on
processors without AVX-512 costs about as much as all the rest of a step.
"""

import numpy as np

PADDING = 256
EMBEDDING_SIZE = 12
HIDDEN_SIZE = 16
BATCH_WINDOWS = 96
LEARNING_RATE = 0.03
MAX_GRADIENT_NORM = 1.0

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}

Weights = dict[str, np.ndarray]


def initial_weights(n_classes: int, random: np.random.Generator) -> Weights:
    """Random weights. The rows of a direction's matrices are reset gate, update gate, proposal.

    The gates need no bias of their own, as the learned embedding can supply one.
    """
    weights = {"embedding": random.normal(0, 1, (EMBEDDING_SIZE, PADDING + 1))}
    for direction in DIRECTIONS:
        for name, shape in (
            ("input", (3 * HIDDEN_SIZE, EMBEDDING_SIZE)),
            ("state", (3 * HIDDEN_SIZE, HIDDEN_SIZE)),
            ("output", (n_classes, HIDDEN_SIZE)),
        ):
            weights[f"{direction}_{name}"] = random.normal(
                0, 0.5 / np.sqrt(shape[1]), shape
            )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def label_positions(
    weights: Weights, symbols: np.ndarray, tapes: dict | None = None
) -> np.ndarray:
    """Class probabilities by (step, class, window) for symbols by (step, window); 0 at padding.

    `tapes` receives each direction's intermediate values, for the backward pass.
    """
    inputs = weights["embedding"].take(symbols, axis=1).transpose(1, 0, 2)
    n_steps, n_windows = symbols.shape
    logits = np.zeros(
        (n_steps, len(weights["forward_output"]), n_windows), inputs.dtype
    )
    size = HIDDEN_SIZE
    for direction, order in DIRECTIONS.items():
        from_input, from_state, to_output = _matrices(weights, direction)
        state = np.zeros((size, n_windows), inputs.dtype)
        for step in range(n_steps)[order]:
            driven = from_input @ inputs[step]
            recalled = from_state @ state
            gates = driven[: 2 * size]
            proposal = driven[2 * size :]
            gates += recalled[: 2 * size]
            _squash(gates)
            gates += 1
            gates *= 0.5
            proposal += gates[:size] * recalled[2 * size :]
            _squash(proposal)
            earlier, state = state, proposal - state
            state *= gates[size:]
            state += earlier
            logits[step] += to_output @ state
            if tapes is not None:
                record = step, earlier, state, gates, proposal, recalled[2 * size :]
                tapes.setdefault(direction, []).append(record)
    logits -= logits.max(axis=1, keepdims=True)
    odds = np.exp(logits, out=logits)
    odds *= ((symbols != PADDING) / odds.sum(axis=1))[:, None]
    return odds


def gradients(weights: Weights, symbols: np.ndarray, classes: np.ndarray) -> Weights:
    """The gradient of the mean cross-entropy of all positions, by backpropagation through time."""
    tapes, size = {}, HIDDEN_SIZE
    is_real = symbols != PADDING
    errors = label_positions(weights, symbols, tapes)
    errors[:, classes, np.arange(len(classes))] -= is_real
    errors /= is_real.sum()
    inputs = weights["embedding"].take(symbols, axis=1).transpose(1, 0, 2)
    input_errors = np.zeros_like(inputs)
    slopes = {name: np.zeros_like(values) for name, values in weights.items()}
    for direction, tape in tapes.items():
        from_input, from_state, to_output = _matrices(weights, direction)
        input_slope, state_slope, output_slope = _matrices(slopes, direction)
        carried = 0
        for step, earlier, state, gates, proposal, recalled in reversed(tape):
            reset, update = gates[:size], gates[size:]
            at_state = carried + to_output.T @ errors[step]
            at_proposal = at_state * update * _squash_slope(proposal)
            at_gates = np.concatenate(
                [at_proposal * recalled, at_state * (proposal - earlier)]
            )
            at_gates *= _squash_slope(2 * gates - 1) / 2
            at_driven = np.concatenate([at_gates, at_proposal])
            at_recalled = np.concatenate([at_gates, at_proposal * reset])
            output_slope += errors[step] @ state.T
            input_slope += at_driven @ inputs[step].T
            state_slope += at_recalled @ earlier.T
            input_errors[step] += from_input.T @ at_driven
            carried = at_state * (1 - update) + from_state.T @ at_recalled
    for feature, slope in enumerate(slopes["embedding"]):
        slope += np.bincount(
            symbols.ravel(), input_errors[:, feature].ravel(), PADDING + 1
        )
    return slopes


def train(
    windows: np.ndarray, classes: np.ndarray, n_updates: int, seed: int = 0
) -> Weights:
    """Fit by Adam to windows by (window, step), drawing each class from 0 up equally often."""
    random = np.random.default_rng(seed)
    class_sizes = np.bincount(classes)
    chances = 1 / (len(class_sizes) * class_sizes[classes])
    weights = initial_weights(len(class_sizes), random)
    means = dict.fromkeys(weights, 0)
    squares = dict.fromkeys(weights, 0)
    batches = random.choice(len(windows), (n_updates, BATCH_WINDOWS), p=chances)
    for update, batch in enumerate(batches, 1):
        slopes = gradients(weights, windows[batch].T, classes[batch])
        norm = np.sqrt(sum(np.square(slope).sum() for slope in slopes.values()))
        rate = LEARNING_RATE * min(1, 2 * (1 - (update - 1) / n_updates))
        for name, slope in slopes.items():
            slope /= max(1, norm / MAX_GRADIENT_NORM)
            means[name] = 0.9 * means[name] + 0.1 * slope
            squares[name] = 0.99 * squares[name] + 0.01 * slope * slope
            spread = np.sqrt(squares[name] / (1 - 0.99**update)) + 1e-8
            weights[name] -= rate * means[name] / (1 - 0.9**update) / spread
    return weights


def _squash(values: np.ndarray) -> None:
    """Bring the values between -1 and 1, in place."""
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _squash_slope(squashed: np.ndarray) -> np.ndarray:
    """The derivative of `_squash`, from its results."""
    return np.square(1 - np.abs(squashed))


def _matrices(weights: Weights, direction: str) -> list[np.ndarray]:
    return [weights[f"{direction}_{name}"] for name in ("input", "state", "output")]
