"""A small neural network that predicts a token from its left and right context.

Each position in the context window has its own embedding table, and the hidden layer is the tanh of the summed
embeddings. The output layer is a class-factored softmax (Goodman, 2001): a softmax over classes times a softmax over
the members of the token's class. It is exactly normalized at about 1/30 of the cost of a full softmax.

If the vocabulary is larger than the number of softmax outputs, the second half of the outputs become the roots of
binary trees with a logistic decision at each internal node, or fork (hierarchical softmax; Morin and Bengio, 2005).
Every token still has its own embeddings and probability, and the cost per token is logarithmic in the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from operator import iadd

import numpy as np

from acequia.llm.matrices import put_rows, allocate_padded, scatter_sum

BATCH_TOKENS = 4096


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: context radius, hidden units, class count (also the class size) and internal tree nodes."""

    radius: int = 2
    hidden: int = 16
    classes: int = 64
    forks: int = 0

    @property
    def tokens(self) -> int:
        """The vocabulary size. This value is also the padding id for positions outside a text."""
        return self.classes**2 + self.forks

    @property
    def roots(self) -> int:
        """The number of softmax outputs that can be tree roots."""
        return (self.classes**2 + 1) // 2

    @property
    def token_bytes(self) -> int:
        """The size in bytes of the weights added per token."""
        return 4 * ((2 * self.radius + 1) * self.hidden + 1)

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings and the class, member and fork weights. Each weight row ends with a bias."""
        softmax_shape = (self.classes, self.hidden + 1)
        fork_shape = (self.forks, self.hidden + 1)
        return [
            (2 * self.radius, self.tokens + 1, self.hidden),
            softmax_shape,
            (self.classes, *softmax_shape),
            fork_shape,
        ]

    def grown_to(self, vocab_size: int) -> NetworkConfig:
        """Return a copy of this config with enough forks for ``vocab_size`` token ids."""
        return replace(self, forks=max(vocab_size - self.classes**2, 0))

    def _nodes(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, node ids and depths of the tokens that are in trees.

        Node ids start at ``roots``, and the parent of node n is n // 2.
        """
        in_tree_idx = np.flatnonzero(token_ids >= self.classes**2 - self.roots)
        nodes = token_ids[in_tree_idx] - self.tokens + 2 * (self.roots + self.forks)
        return in_tree_idx, nodes, np.frexp(nodes // self.roots)[1] - 1

    def outputs(self, token_ids: np.ndarray) -> np.ndarray:
        """Map each token to its softmax output. Tokens in a tree map to the tree's root."""
        in_tree_idx, nodes, depths = self._nodes(token_ids)
        output_ids = token_ids.copy()
        output_ids[in_tree_idx] = (nodes >> depths) + self.classes**2 - 2 * self.roots
        return output_ids

    def paths(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the tokens in trees, their ancestor forks and the branch sign at each fork.

        Signs are 1 or -1, with 0 as padding past the root.
        """
        in_tree_idx, nodes, depths = self._nodes(token_ids)
        path_nodes = nodes.astype(np.int32)[:, None] >> np.arange(
            depths.max(initial=0), dtype=np.int32
        )
        fork_ids = (path_nodes >> 1) - self.roots
        return (
            in_tree_idx,
            np.maximum(fork_ids, 0),
            ((2 * (path_nodes & 1) - 1) * (fork_ids >= 0)).astype(np.float32),
        )

    def contexts(self, token_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return the context ids, with one row per window position and one column per token, excluding the target."""
        positions = np.arange(len(token_ids)) + self.radius * (text_indices + 1)
        padded = np.full(
            positions.max(initial=0) + self.radius + 1, self.tokens, np.int32
        )
        padded[positions] = token_ids
        return np.array(
            [
                padded[positions + offset]
                for offset in range(-self.radius, self.radius + 1)
                if offset
            ]
        )


class WindowNetwork:
    """A context-window network whose layers are views into one flat ``weights`` vector.

    Computation uses at least float32. For the large tables, only the rows that a batch uses are cast.
    """

    def __init__(self, shape: NetworkConfig, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        flat_layers = np.split(
            weights, np.cumsum([math.prod(layer) for layer in shape.layers[:-1]])
        )
        self.precision = np.promote_types(weights.dtype, np.float32)
        self.embeddings, *softmax_tables, self.fork_weights = map(
            np.reshape, flat_layers, shape.layers
        )
        self.class_weights, self.member_weights = (
            table.astype(self.precision, copy=False) for table in softmax_tables
        )
        self.tables = [
            self.class_weights,
            self.member_weights,
            self.fork_weights,
            *self.embeddings,
        ]

    def _rows(self, table: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        return table.take(row_ids, axis=0).astype(self.precision, copy=False)

    @classmethod
    def untrained(cls, shape: NetworkConfig, counts: np.ndarray) -> WindowNetwork:
        """Initialize a network with small random weights and biases set from the unigram ``counts``."""
        num_weights = sum(math.prod(layer) for layer in shape.layers)
        network = cls(
            shape,
            0.05 * np.random.default_rng(0).standard_normal(num_weights, np.float32),
        )
        token_ids, counts = np.arange(shape.tokens), counts + 0.5
        counts_by_class = (
            np.bincount(shape.outputs(token_ids), counts)
            .reshape(shape.classes, shape.classes)
            .T
        )
        network.class_weights[:, -1] = np.log(
            counts_by_class.sum(axis=1) / counts_by_class.sum()
        )
        network.member_weights[:, :, -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        in_tree_idx, fork_ids, signs = shape.paths(token_ids)
        branch_counts = (
            ((signs == sign) * counts[in_tree_idx, None]).ravel() for sign in (1, -1)
        )
        network.fork_weights[:, -1] = np.log(
            np.divide(
                *(np.bincount(fork_ids.ravel(), branch) for branch in branch_counts)
            )
        )
        return network

    def _batches(self, token_ids: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
        """Split the token indices into batches, each sorted by class so that a class needs only one matmul."""
        class_ids = (self.shape.outputs(token_ids) % self.shape.classes).astype(
            np.uint16
        )
        batches = (
            order[start : start + BATCH_TOKENS]
            for start in range(0, len(order), BATCH_TOKENS)
        )
        return [batch[np.argsort(class_ids[batch], kind="stable")] for batch in batches]

    def _forward(self, contexts: np.ndarray, token_ids: np.ndarray):
        """Return the hidden layer, both unnormalized softmaxes, the target index and each class's token slice."""
        member_ids, class_ids = np.divmod(
            self.shape.outputs(token_ids), self.shape.classes
        )
        bounds = np.searchsorted(class_ids, np.arange(self.shape.classes + 1)).tolist()
        class_slices = [slice(start, end) for start, end in pairwise(bounds)]
        hidden = np.ones((len(token_ids), self.shape.hidden + 1), self.precision)
        embedding_sum = reduce(iadd, map(self._rows, self.embeddings, contexts))
        hidden[:, :-1] = np.tanh(embedding_sum, out=embedding_sum)

        scores = allocate_padded(
            (2, self.shape.classes, len(token_ids)), self.precision
        )
        np.matmul(self.class_weights, hidden.T, out=scores[0])
        for weights, class_slice in zip(self.member_weights, class_slices):
            np.matmul(weights, hidden[class_slice].T, out=scores[1, :, class_slice])
        for logits in scores:
            logits -= logits.max(axis=0)
            np.exp(logits, out=logits)
        return (
            hidden,
            scores,
            ([[0], [1]], np.array([class_ids, member_ids]), np.arange(len(token_ids))),
            class_slices,
        )

    def log_probabilities(
        self, contexts: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        log_probs = np.empty(len(token_ids))
        for batch in self._batches(token_ids, np.arange(len(token_ids))):
            hidden, scores, target_idx, _ = self._forward(
                contexts.take(batch, axis=1), token_ids[batch]
            )
            target_probs = scores[target_idx] * (1 / scores.sum(axis=1))
            log_probs[batch] = np.log(
                np.maximum(target_probs, np.finfo(np.float32).tiny)
            ).sum(axis=0)
            in_tree_idx, fork_ids, signs = self.shape.paths(token_ids[batch])
            logits = signs * np.einsum(
                "tfh,th->tf",
                self._rows(self.fork_weights, fork_ids),
                hidden.take(in_tree_idx, axis=0),
            )
            branch_log_probs = np.minimum(logits, 0) - np.log1p(np.exp(-np.abs(logits)))
            log_probs[batch[in_tree_idx]] += np.einsum(
                "tf,tf->t", branch_log_probs, np.abs(signs)
            )
        return log_probs

    def _slopes(
        self, contexts: np.ndarray, token_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse gradient of each table in ``tables``, as row ids and the gradients of those rows.

        A table is not read after its gradient is yielded, so it can be updated while its rows are in the CPU cache.
        """
        hidden, logit_grads, target_idx, class_slices = self._forward(
            contexts, token_ids
        )
        logit_grads *= 1 / logit_grads.sum(axis=1, keepdims=True)
        logit_grads[target_idx] -= 1
        member_grads = np.empty_like(self.member_weights)
        hidden_grads = np.empty_like(hidden)
        for weights, weight_grads, class_slice in zip(
            self.member_weights, member_grads, class_slices
        ):
            member_logit_grads = logit_grads[1, :, class_slice]
            np.matmul(member_logit_grads, hidden[class_slice], out=weight_grads)
            np.matmul(member_logit_grads.T, weights, out=hidden_grads[class_slice])
        hidden_grads += logit_grads[0].T @ self.class_weights
        class_ids = np.arange(self.shape.classes)
        yield class_ids, logit_grads[0] @ hidden
        yield class_ids, member_grads

        in_tree_idx, fork_ids, signs = self.shape.paths(token_ids)
        path_weights = self._rows(self.fork_weights, fork_ids)
        inputs = hidden.take(in_tree_idx, axis=0)
        fork_logit_grads = (
            np.abs(signs) * np.tanh(np.einsum("tfh,th->tf", path_weights, inputs) / 2)
            - signs
        ) / 2
        put_rows(
            hidden_grads,
            in_tree_idx,
            hidden_grads.take(in_tree_idx, axis=0)
            + np.einsum("tf,tfh->th", fork_logit_grads, path_weights),
        )
        yield scatter_sum(fork_ids.T.copy(), inputs, fork_logit_grads.T.copy())

        embedding_grads = (hidden_grads * (1 - hidden * hidden))[:, :-1].copy()
        for context_ids in contexts:
            yield scatter_sum(context_ids, embedding_grads)

    def gradient(self, contexts: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood. The tokens must be sorted by class."""
        grad_network = WindowNetwork(self.shape, np.zeros_like(self.weights))
        for table, (row_ids, grads) in zip(
            grad_network.tables, self._slopes(contexts, token_ids)
        ):
            table[row_ids] = grads
        return grad_network.weights

    def learn(
        self,
        contexts: np.ndarray,
        token_ids: np.ndarray,
        squared_grads: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one AdaGrad epoch over the shuffled tokens, accumulating squared gradients in ``squared_grads``."""
        accumulators = WindowNetwork(self.shape, squared_grads).tables
        for batch in self._batches(
            token_ids, np.random.default_rng(len(token_ids)).permutation(len(token_ids))
        ):
            sparse_grads = self._slopes(contexts.take(batch, axis=1), token_ids[batch])
            for table, accumulator, (row_ids, grads) in zip(
                self.tables, accumulators, sparse_grads
            ):
                sum_squares = accumulator.take(row_ids, axis=0)
                sum_squares += grads * grads
                put_rows(accumulator, row_ids, sum_squares)
                grads *= learning_rate
                grads /= np.sqrt(sum_squares, out=sum_squares)
                put_rows(
                    table,
                    row_ids,
                    np.subtract(table.take(row_ids, axis=0), grads, out=grads),
                )
