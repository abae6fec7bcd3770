"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with boolean labels."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

Chain = Sequence[Sequence[str]]

_LEARNING_RATE = 0.5


class ChainModel(NamedTuple):
    """Feature weights and transition scores of a binary CRF.

    The score of a label sequence is the sum of the feature weights of items labelled true, plus
    ``transitions[previous][current]`` for each pair of adjacent labels.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence by Viterbi decoding. Unknown features have zero weight."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        get_weight, backpointers = self.weights.get, []
        false_score = true_score = 0.0
        for i, features in enumerate(chain):
            if i:
                to_false = (false_score + false_to_false, true_score + true_to_false)
                to_true = (false_score + false_to_true, true_score + true_to_true)
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                false_score = max(to_false)
                true_score = max(to_true)
            true_score += sum([get_weight(feature, 0.0) for feature in features])
        labels = [true_score > false_score] if chain else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit(
    examples: Sequence[tuple[Chain, Sequence[bool]]],
    prior: ChainModel,
    l2_penalty: float = 3e-4,
    epochs: int = 60,
) -> ChainModel:
    """Fit a CRF by gradient ascent with AdaGrad updates.

    The objective is the mean log-likelihood per item, minus ``l2_penalty / 2`` times the squared distance from
    ``prior``. Parameters that the examples provide no evidence for keep their prior values.
    """
    items = [features for chain, _ in examples for features in chain]
    if not items:
        return prior
    feature_ids: dict[str, int] = {}
    columns = np.array(
        [
            feature_ids.setdefault(name, len(feature_ids))
            for features in items
            for name in features
        ],
        int,
    )
    rows = np.repeat(np.arange(len(items)), list(map(len, items)))
    lengths = np.array([len(chain) for chain, _ in examples])
    mask = np.arange(lengths.max()) < lengths[:, None]
    labels = np.zeros(mask.shape, int)
    scores = np.zeros(mask.shape)
    labels[mask] = [label for _, chain_labels in examples for label in chain_labels]
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]], minlength=4
    )

    prior_params = np.array(
        [
            *np.ravel(prior.transitions),
            *(prior.weights.get(name, 0.0) for name in feature_ids),
        ],
        float,
    )
    params = prior_params.copy()
    squared_gradient_sum = np.full(len(prior_params), 1e-8)
    for _ in range(epochs):
        scores[mask] = np.bincount(rows, params[4:][columns], len(items))
        marginals, expected_counts = _forward_backward(
            scores, mask, params[:4].reshape(2, 2)
        )
        residuals = (labels - marginals)[mask]
        gradient = np.append(
            observed_counts - expected_counts.ravel(),
            np.bincount(columns, residuals[rows], len(feature_ids)),
        )
        gradient = gradient / len(items) - l2_penalty * (params - prior_params)
        squared_gradient_sum += gradient**2
        params += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    learned_weights = dict(zip(feature_ids, params[4:].tolist()))
    return ChainModel(
        {**prior.weights, **learned_weights}, params[:4].reshape(2, 2).tolist()
    )


def _forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all chains and return each item's marginal P(true) and the expected transition counts."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values[0] + values[1])

    edge_potentials = np.exp(transitions)
    mask = mask.T
    node_potentials = np.stack([np.ones(mask.shape), np.exp(scores.T)], axis=1)
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    for t in range(1, len(mask)):
        forward[t] = normalize(edge_potentials.T @ forward[t - 1] * node_potentials[t])
    expected_counts = np.zeros((2, 2))
    for t in range(len(mask) - 1, 0, -1):
        weighted_backward = node_potentials[t] * backward[t]
        message = edge_potentials @ weighted_backward
        expected_counts += edge_potentials * (
            forward[t - 1]
            * mask[t]
            / (forward[t - 1] * message).sum(axis=0)
            @ weighted_backward.T
        )
        backward[t - 1] = np.where(mask[t], normalize(message), 1.0)
    beliefs = forward * backward
    return (beliefs[:, 1] / beliefs.sum(axis=1)).T, expected_counts
