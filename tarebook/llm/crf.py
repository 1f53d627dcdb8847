"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays and delimited by ``offsets``. Forward-backward multiplies the
potential matrices pairwise instead of sequentially, so a sequence of length n takes O(log n) array passes.
"""

from dataclasses import dataclass

import numpy as np

from tarebook.llm.arrays import lengths_to_offsets, ranges

_MAX_SCORE = 30


@dataclass(frozen=True)
class ChainCRF:
    """A CRF where ``weights`` score tag 1 per feature and ``transitions[i, j]`` scores tag ``j`` after tag ``i``.

    Each token is a row of feature indices, where -1 means no feature. The last weight is reserved for -1 and stays 0.
    """

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(1) + self.bias

    def pair_marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pairwise marginals: ``[i, j, t]`` is the probability of tag ``i`` at ``t - 1`` and ``j`` at ``t``."""
        if not len(emissions):
            return np.empty((2, 2, 0))
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(emissions), axis=2
        )
        # Ignore the transition into each sequence's first token, which makes the sequences independent.
        potentials[:, :, _sequence_starts(offsets)] = 1
        potentials[:, 1] *= np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
        boundary = np.ones((2, 1))
        forward = np.hstack([boundary, _forward_messages(potentials)[:, :-1]])
        backward = np.hstack(
            [
                _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, -2::-1],
                boundary,
            ]
        )
        pair_scores = forward[:, None] * potentials * backward[None]
        return pair_scores / pair_scores.sum((0, 1))

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        return self.pair_marginals(emissions, offsets)[:, 1].sum(0)


def fit_crf(
    word_features: np.ndarray,
    word_ids: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_steps: int = 400,
    batch_tokens: int = 12_000,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.3,
) -> ChainCRF:
    """Maximise the L2-penalised likelihood of ``tags`` with AdaGrad. Token ``t`` has ``word_features[word_ids[t]]``."""
    odds = (tags.sum() + 0.01) / (len(tags) - tags.sum() + 1)
    model = ChainCRF(
        np.zeros(word_features.max(initial=-1) + 2), np.log([odds]), np.zeros((2, 2))
    )
    parameters = (model.weights, model.bias, model.transitions)
    squared_grad_sums = [np.full_like(param, 0.1) for param in parameters]
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for _ in range(n_steps if len(word_ids) else 0):
        batch = rng.permutation(len(lengths))
        batch = batch[: np.searchsorted(np.cumsum(lengths[batch]), batch_tokens) + 1]
        tokens = ranges(offsets[batch], lengths[batch])
        gradients = _compute_gradients(
            model,
            word_features[word_ids[tokens]],
            tags[tokens],
            lengths_to_offsets(lengths[batch]),
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            gradient -= l2_penalty * len(tokens) / len(word_ids) * param
            squared_grad_sum += gradient**2
            param += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _compute_gradients(
    model: ChainCRF, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients (observed minus expected counts) for the weights, bias and transitions."""
    pair_probs = model.pair_marginals(model.emissions(features), offsets)
    residuals = tags - pair_probs[:, 1].sum(0)
    feature_grads = np.bincount(
        features.ravel() + 1,
        np.repeat(residuals, features.shape[1]),
        len(model.weights),
    )
    has_previous = np.ones(len(tags))
    has_previous[_sequence_starts(offsets)] = 0
    observed = np.bincount(2 * np.roll(tags, 1) + tags, has_previous, 4).reshape(2, 2)
    return [
        np.append(feature_grads[1:], 0),
        residuals.sum(keepdims=True),
        observed - (pair_probs * has_previous).sum(2),
    ]


def _sequence_starts(offsets: np.ndarray) -> np.ndarray:
    return offsets[offsets < offsets[-1]]


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the column sums of each prefix product of the matrices, normalised to sum to 1."""
    size = potentials.shape[2]
    messages = np.empty((2, size))
    messages[:, 0] = potentials[:, :, 0].sum(0)
    if size > 1:
        products = np.einsum(
            "ijt,jkt->ikt", potentials[:, :, : size - 1 : 2], potentials[:, :, 1::2]
        )
        messages[:, 1::2] = _forward_messages(products / products.sum((0, 1)))
        messages[:, 2::2] = np.einsum(
            "it,ijt->jt", messages[:, 1 : size - 1 : 2], potentials[:, :, 2::2]
        )
    return messages / messages.sum(0)
