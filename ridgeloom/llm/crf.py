"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over integer features.

Sequences are concatenated into one array, and each timestep is vectorised over all sequences that are long enough.
Label 0 is the background label, which precedes and follows every sequence.
"""

from dataclasses import dataclass

import numpy as np

from ridgeloom.functions.arrays import row_dots
from ridgeloom.llm.optimizer import lbfgs

TRAINING_STEPS = 60
EMISSION_PENALTY = 0.01
TRANSITION_PENALTY = 0.1
# Softmax-margin training cost for mislabelling a background position (Gimpel and Smith, 2010). It makes false
# positives rare and leaves few candidate positions, which speeds up decoding.
FALSE_POSITIVE_COST = 4.0


def _steps(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the positions at each timestep, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts, active_counts = (
        starts[order],
        len(lengths) - np.bincount(lengths).cumsum()[:-1],
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def _candidate_positions(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the best path may have a non-background label.

    A span of non-background labels is on the best path only if it outscores the background. It must therefore lie
    in a window whose per-position upper bounds on the gain sum to more than 0.
    """
    relative = transitions - transitions[0, 0]
    max_transition_gain = (relative.max(axis=0) + relative[:, 0].clip(0)).astype(
        scores.dtype
    )
    label_scores = scores.T.copy()
    gains = np.where(
        mask,
        (label_scores[1:] + max_transition_gain[1:, None]).max(axis=0)
        - label_scores[0],
        0,
    )
    prefix_sums = np.concatenate([[0], gains.cumsum(dtype=np.float64)])
    return mask & (
        np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        > np.minimum.accumulate(prefix_sums[:-1])
    )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels for each run of positions where `mask` is true, and 0 elsewhere."""
    steps = _steps(*_runs(_candidate_positions(scores, transitions, mask)))
    labels = np.zeros(len(scores) + 1, np.int16)
    trellis = []
    for positions in steps:
        incoming = (
            (trellis[-1][: len(positions), :, None] + transitions).max(axis=1)
            if trellis
            else transitions[0]
        )
        trellis.append(incoming + scores[positions])
    for positions, path_scores in zip(reversed(steps), reversed(trellis)):
        labels[positions] = (path_scores + transitions.T[labels[positions + 1]]).argmax(
            axis=1
        )
    return labels[:-1]


def marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward and return per-position label probabilities, expected transition counts and log Z.

    `mask` must be false at the first and last positions.
    """
    steps = _steps(*_runs(mask))
    exp_transitions = np.exp(transitions)
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.where(
        mask[:, None], np.exp(scores - max_scores), np.eye(len(exp_transitions))[0]
    )

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ np.ones((len(exp_transitions), 1)))

    forward = potentials.copy()
    backward = potentials.copy()
    for positions in steps:
        forward[positions] = normalize(
            forward[positions - 1] @ exp_transitions * potentials[positions]
        )
    for positions in reversed(steps):
        backward[positions] = normalize(
            backward[positions + 1] @ exp_transitions.T * potentials[positions]
        )
    incoming = forward[:-1] @ exp_transitions
    transition_mask = mask[:-1] | mask[1:]
    scaled_backward = backward[1:] / row_dots(incoming, backward[1:])[:, None]
    log_partition = (
        np.log(row_dots(incoming, potentials[1:])[transition_mask]).sum()
        + max_scores[mask].sum()
    )
    return (
        np.vstack([potentials[:1], incoming * scaled_backward]),
        exp_transitions * (forward[:-1].T * transition_mask @ scaled_backward),
        log_partition,
    )


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission weights per feature and label, and transition weights per label pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per position and label. `features` has shape (templates, positions)."""
        total = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            total += self.emissions.take(template, axis=0)
        return total

    def decode(self, features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return viterbi(self.scores(features), self.transitions, mask)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> "ChainCrf":
        """Maximise the L2-regularised likelihood of `labels`. `shape` is (number of features, number of labels)."""
        feature_ids, features, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        num_labels = shape[1]
        one_hot = np.eye(shape[1])[labels]
        observed_transitions = one_hot[:-1].T * (mask[:-1] | mask[1:]) @ one_hot[1:]
        flat_indices = [
            (template[:, None] * num_labels + np.arange(num_labels)).ravel()
            for template in features
        ]
        margin = FALSE_POSITIVE_COST * np.outer(labels == 0, np.arange(num_labels) > 0)
        penalties = np.repeat(
            [EMISSION_PENALTY, TRANSITION_PENALTY], [len(feature_ids), num_labels]
        )[:, None]
        # Frequent features take smaller steps than rare ones, so that all weights converge at a similar rate.
        preconditioner = (
            np.append(counts, np.full(num_labels, np.mean(counts)))[:, None] ** -0.25
        )

        def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
            weights = scaled_weights * preconditioner
            model = cls(*np.split(weights, [len(feature_ids)]))
            scores = model.scores(features) + margin
            label_probs, expected_transitions, log_partition = marginals(
                scores, model.transitions, mask
            )
            loss = (
                log_partition
                - row_dots(scores, one_hot)[mask].sum()
                - np.vdot(observed_transitions, model.transitions)
            )
            errors = (label_probs - one_hot).ravel()
            emission_gradient = sum(
                np.bincount(indices, errors, len(feature_ids) * num_labels)
                for indices in flat_indices
            )
            gradient = (
                np.vstack(
                    [
                        emission_gradient.reshape(-1, num_labels),
                        expected_transitions - observed_transitions,
                    ]
                )
                + penalties * weights
            )
            return loss + (penalties * weights**2).sum() / 2, gradient * preconditioner

        weights = preconditioner * lbfgs(
            np.zeros((len(feature_ids) + num_labels, num_labels)),
            objective,
            TRAINING_STEPS,
        )
        emissions = np.zeros(shape, np.float32)
        emissions[feature_ids] = weights[: len(feature_ids)]
        return cls(emissions, weights[len(feature_ids) :])
