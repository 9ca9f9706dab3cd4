"""Log-bilinear language model that predicts a vocabulary unit from the previous two (Mnih and Hinton, 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from basinrank.llm.arrays import sigmoid

_UNITS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training runs for a single epoch. Documents are hash-partitioned into ``phases``, and each phase into shards
    of about ``shard_tokens`` tokens. Each task runs ``steps`` gradient steps on a shard, and the resulting models
    are averaged per phase. Counts for the top ``frequent_tokens`` tokens are shipped with the tasks; all other
    counts are looked up with a join.
    """

    word_units: int = 1536
    dimensions: int = 24
    noise_samples: int = 15
    phases: int = 3
    shard_tokens: int = 1_000_000
    steps: int = 400
    learning_rate: float = 0.15
    frequent_tokens: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """Log-bilinear model with its parameters stored in one flat array.

    A unit's logit is the sum of its log frequency, its bias, and the dot product of its output embedding with a
    linear projection of the context embeddings.
    """

    log_frequencies: np.ndarray
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def initial(cls, unit_counts: np.ndarray, config: TrainingConfig) -> Network:
        """Initialise a network that approximates the unigram distribution in every context."""
        n_units, dim = len(unit_counts), config.dimensions
        parameters = np.random.default_rng(config.seed).normal(
            0, 0.05, (2 * n_units + 1 + 2 * dim) * dim + n_units
        )
        network = cls(
            np.log(unit_counts / unit_counts.sum()).astype(np.float32),
            dim,
            parameters.astype(np.float32),
        )
        _, _, position_weights, biases = network.views(network.parameters)
        position_weights += np.tile(np.eye(dim, dtype=np.float32), (2, 1))
        biases[:] = 0
        return network

    def views(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a flat array into views of the input embeddings, output embeddings, position weights and biases.

        The last input embedding is the start-of-text marker. The two position matrices are stacked in one view.
        """
        n_units = len(self.log_frequencies)
        return (
            *np.split(
                flat[:-n_units].reshape(-1, self.dimensions),
                [n_units + 1, 2 * n_units + 1],
            ),
            flat[-n_units:],
        )

    def contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the two preceding units for each unit. The texts delimited by ``offsets`` must be non-empty."""
        contexts = np.empty((len(units), 2), np.int32)
        for column in contexts.T:
            column[1:] = units[:-1]
            column[offsets[:-1]] = len(self.log_frequencies)
            units = column
        return contexts

    def trained(
        self, contexts: np.ndarray, units: np.ndarray, config: TrainingConfig, lr: float
    ) -> np.ndarray:
        """Run one epoch of AdaGrad over the tokens and return the updated parameters.

        Uses noise-contrastive estimation with in-batch negatives: tokens are shuffled into small groups, and the
        rest of a token's group serves as its noise samples. These follow the unigram distribution, so the unit
        frequencies cancel out of the log-odds of data versus noise.
        """
        # ``np.add.at`` is 20x slower on an array that inherits its dtype from an unpickled array.
        parameters = self.parameters.astype(np.float32)
        gradient = np.zeros(len(self.parameters), np.float32)
        squared_grad_sum = np.full_like(parameters, 4.0)
        inputs, outputs, position_weights, biases = self.views(parameters)
        grad_inputs, grad_outputs, grad_position_weights, grad_biases = self.views(
            gradient
        )
        dim = self.dimensions
        group_size = config.noise_samples + 1
        order = np.random.default_rng(config.seed).permutation(len(units))
        groups = np.resize(order, (math.ceil(len(units) / group_size), group_size))
        labels = np.eye(group_size, dtype=np.float32)
        columns = np.arange(dim)
        for batch in np.array_split(groups, min(config.steps, len(groups))):
            context_ids = contexts[batch.ravel()].ravel()
            targets = units[batch].astype(np.int64)
            context_vectors = inputs[context_ids].reshape(-1, 2 * dim)
            target_vectors = outputs[targets]
            predicted = (context_vectors @ position_weights).reshape(
                -1, group_size, dim
            )
            log_odds = (
                predicted @ target_vectors.mT
                + biases[targets][:, None]
                - math.log(config.noise_samples)
            )
            errors = labels - sigmoid(log_odds)
            grad_predicted = (errors @ target_vectors).reshape(-1, dim)
            gradient[:] = 0
            grad_position_weights[:] = (
                context_vectors.T @ grad_predicted / len(context_vectors) ** 0.5
            )
            for grad_table, rows, row_grads in (
                (grad_inputs, context_ids, grad_predicted @ position_weights.T),
                (grad_outputs, targets, errors.mT @ predicted),
            ):
                np.add.at(
                    grad_table.ravel(),
                    (rows[..., None] * dim + columns).ravel(),
                    row_grads.ravel(),
                )
            np.add.at(grad_biases, targets.ravel(), errors.sum(axis=1).ravel())
            squared_grad_sum += gradient * gradient
            parameters += lr * gradient / np.sqrt(squared_grad_sum)
        return parameters

    def log_normalisers(self) -> np.ndarray:
        """Return the log partition function of every context, indexed by its last and second-last unit.

        A logit is a sum of one term per context position, so its exponential factorises, and the sums over
        the vocabulary for all contexts reduce to a single matrix multiplication.
        """
        last, second_last, outputs, base_logits = self._terms()
        logits = last @ outputs.T + base_logits, second_last @ outputs.T
        row_maxima = [terms.max(axis=1, keepdims=True) for terms in logits]
        exp_last, exp_second_last = (
            np.exp(terms - row_max, out=terms)
            for terms, row_max in zip(logits, row_maxima)
        )
        return np.log(exp_last @ exp_second_last.T) + row_maxima[0] + row_maxima[1].T

    def log_probabilities(
        self, contexts: np.ndarray, units: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return each unit's natural log probability given its context, normalised exactly over the vocabulary."""
        last, second_last, outputs, base_logits = self._terms()
        log_probs = np.empty(len(units), np.float32)
        for start in range(0, len(units), _UNITS_PER_CHUNK):
            chunk = slice(start, start + _UNITS_PER_CHUNK)
            last_ids, second_last_ids = contexts[chunk].T
            predicted = last.take(last_ids, axis=0) + second_last.take(
                second_last_ids, axis=0
            )
            logits = (
                np.einsum("ij,ij->i", predicted, outputs.take(units[chunk], axis=0))
                + base_logits[units[chunk]]
            )
            log_probs[chunk] = logits - log_normalisers[last_ids, second_last_ids]
        return log_probs

    def _terms(self) -> tuple[np.ndarray, ...]:
        """Return the projected input embeddings per position, output embeddings and context-independent logits."""
        inputs, outputs, position_weights, biases = self.views(self.parameters)
        return (
            *(inputs @ position_weights.reshape(2, self.dimensions, -1)),
            outputs,
            biases + self.log_frequencies,
        )
