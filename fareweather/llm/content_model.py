"""A conditional random field that labels page tree nodes as content or boilerplate.

The pairwise potential between a node and its parent is a 2 x 2 table over their states, summed from
one such table per node feature. On a tree, one upward and one downward pass of sum-product message
passing give exact marginals. Both passes are vectorised by depth level across all pages in a batch.
"""

from collections.abc import Sequence

import numpy as np

from fareweather.llm.page_tree import PageTrees, NodeRole, NodeType

# Initial weights per feature: its contribution to the log potential of a content node under a
# non-content parent and under a content parent. They encode markup semantics and act as priors
# where the labelled pages provide no evidence.
FEATURES = {
    "element": (-4.0, 2.0),
    "text": (-6.0, 2.0),
    "root": (-2.0, 0.0),
    "paragraph": (1.0, 0.5),
    "heading": (1.0, 0.5),
    "article": (6.0, 2.0),
    "wrapper": (3.0, 0.0),
    "furniture": (-15.0, -15.0),
    "beside_article": (-8.0, -8.0),
    "mostly_links": (-3.0, -4.0),
    "long_prose": (2.0, 2.0),
    "most_of_page": (3.0, 0.0),
}
INITIAL_WEIGHTS = np.array(list(FEATURES.values()))

_LONG_PROSE_CHARACTERS = 80


class Forest:
    """Array representation of a batch of page trees, with nodes grouped into levels by depth."""

    def __init__(self, trees: PageTrees) -> None:
        self.texts = trees.texts
        self.roots = np.array(trees.roots, np.intp)
        self.parents = np.array(trees.parents, np.intp)
        self.shapes = np.array(trees.shapes, np.int8)
        self.roles = np.array(trees.roles, np.int8)
        self.pages = (
            np.searchsorted(self.roots, np.arange(len(self.parents)), "right") - 1
        )
        depths = np.array(trees.depths, np.intp)
        nodes_by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(nodes_by_depth, np.cumsum(np.bincount(depths))[:-1])[1:]
        self._lengths = np.fromiter(map(len, trees.texts), float, len(trees.texts))
        self._links = np.array(trees.link_lengths, float)
        self._bypass_inner_boxes()

    def _bypass_inner_boxes(self) -> None:
        """Reparent a neutral container's children to its parent if the parent has no other text."""
        lengths = self.subtree_sums(self._lengths)
        is_redundant = (self.shapes == NodeType.BOX) & (self.roles == NodeRole.NEUTRAL)
        is_redundant &= (lengths == lengths[self.parents]) & ~np.isin(
            self.parents, self.roots
        )
        for level in self.levels:
            children = level[is_redundant[self.parents[level]]]
            self.parents[children] = self.parents[self.parents[children]]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Propagate a boolean mask to all descendants of the selected nodes."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parents[level]]
        return mask

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the page root's value for each node."""
        return values[self.roots][self.pages]

    def regions(
        self, ignored_roles: Sequence[NodeRole] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the boilerplate nodes and article nodes, based on the markup.

        A boilerplate element that contains an article and nearly all of the page's prose is
        treated as a layout container instead.
        """
        is_article = (self.roles == NodeRole.ARTICLE) & (
            NodeRole.ARTICLE not in ignored_roles
        )
        prose_lengths = self.subtree_sums(self._lengths - self._links)
        main_node_counts = self.subtree_sums(
            np.isin(self.roles, (NodeRole.ARTICLE, NodeRole.WRAPPER))
        )
        is_layout = (main_node_counts == self.of_page(main_node_counts)) & (
            main_node_counts > 0
        )
        is_layout &= prose_lengths >= 0.8 * self.of_page(prose_lengths)
        is_boilerplate = (self.roles == NodeRole.FURNITURE) & (
            NodeRole.FURNITURE not in ignored_roles
        )
        in_boilerplate = self.within(is_boilerplate & ~is_layout)
        return (
            in_boilerplate,
            self.within(is_article & ~in_boilerplate) & ~in_boilerplate,
        )

    def features(self, ignored_roles: Sequence[NodeRole] = ()) -> np.ndarray:
        """Return one row of ``FEATURES`` per node, treating ``ignored_roles`` as unmarked.

        Elements without text get all-zero features, so they do not affect predictions.
        """
        in_boilerplate, in_article = self.regions(ignored_roles)
        is_text = self.shapes == NodeType.TEXT
        is_root = self.parents == np.arange(len(self.parents))
        lengths = self.subtree_sums(self._lengths * ~in_boilerplate)
        link_lengths = self.subtree_sums(self._links * ~in_boilerplate)
        prose_lengths = lengths - link_lengths
        article_prose_lengths = self.subtree_sums(
            (self._lengths - self._links) * in_article
        )
        has_article = self.of_page(article_prose_lengths) > 0.25 * self.of_page(
            prose_lengths
        )
        columns = {
            "element": ~is_text,
            "text": is_text,
            "root": is_root,
            "paragraph": self.shapes == NodeType.PARAGRAPH,
            "heading": self.shapes == NodeType.HEADING,
            "article": in_article & (self.roles == NodeRole.ARTICLE),
            "wrapper": (self.roles == NodeRole.WRAPPER)
            & (NodeRole.WRAPPER not in ignored_roles),
            "furniture": in_boilerplate,
            "beside_article": has_article & ~in_article,
            "mostly_links": (link_lengths > 0.6 * lengths)
            & (self.shapes != NodeType.HEADING),
            "long_prose": is_text & (prose_lengths >= _LONG_PROSE_CHARACTERS),
            "most_of_page": ~is_text
            & (prose_lengths > 0.5 * self.of_page(prose_lengths)),
        }
        has_text = self.subtree_sums(self._lengths) > 0
        return np.column_stack([columns[name] & has_text for name in FEATURES]).astype(
            float
        )

    def states_for(self, content_blocks: np.ndarray) -> np.ndarray:
        """Label the nodes on the paths from the content blocks to their lowest common ancestor."""
        block_counts = self.subtree_sums(content_blocks)
        contains_all = (block_counts == self.of_page(block_counts)) & (
            self.shapes != NodeType.TEXT
        )
        is_above_lca = contains_all & (self.subtree_sums(contains_all) > 1)
        return (block_counts > 0) & ~is_above_lca

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return P(content, non-content parent) and P(content, content parent) for each node.

        ``scores`` holds the log potentials of these two cases; a non-content node has log potential
        0. Roots are treated as having a non-content parent.
        """
        child_log_odds = np.zeros(len(scores))
        for level in reversed(self.levels):
            message = np.logaddexp(0, scores[level] + child_log_odds[level, None])
            np.add.at(
                child_log_odds, self.parents[level], message[:, 1] - message[:, 0]
            )
        joint = np.exp(-np.logaddexp(0, -scores - child_log_odds[:, None]))
        joint[self.roots, 1] = 0
        for level in self.levels:
            parent_probs = joint[self.parents[level]].sum(axis=1)
            joint[level] *= np.column_stack([1 - parent_probs, parent_probs])
        return joint

    def observed(self, states: np.ndarray) -> np.ndarray:
        """Encode observed states as indicators in the same layout as ``marginals``."""
        parent_states = states[self.parents]
        parent_states[self.roots] = False
        return np.column_stack(
            [states & ~parent_states, states & parent_states]
        ).astype(float)


def fit_weights(
    forest: Forest,
    content_blocks: np.ndarray,
    num_steps: int = 60,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Maximise the labelled pages' likelihood, with L2 regularisation towards the initial weights.

    Each page is augmented with variants that drop its article roles or all of its roles, so the
    model generalises to pages without semantic markup. The gradient is the observed minus the
    expected feature counts. Each weight's step size adapts to the sign of its gradient (Rprop).
    """
    weights = INITIAL_WEIGHTS.copy()
    if not content_blocks.any():
        return weights
    article_roles = (NodeRole.ARTICLE, NodeRole.WRAPPER)
    feature_matrices = [
        forest.features(ignored)
        for ignored in ((), article_roles, (*article_roles, NodeRole.FURNITURE))
    ]
    observed = forest.observed(forest.states_for(content_blocks))
    step_sizes = np.full(weights.shape, 0.1)
    prev_grad = np.zeros(weights.shape)
    for _ in range(num_steps):
        data_grad = sum(
            x.T @ (observed - forest.marginals(x @ weights)) for x in feature_matrices
        )
        grad = data_grad / len(forest.roots) - l2_penalty * (weights - INITIAL_WEIGHTS)
        step_sizes = np.minimum(
            step_sizes * np.where(grad * prev_grad < 0, 0.5, 1.2), 1.0
        )
        weights += step_sizes * np.sign(grad)
        prev_grad = grad
    return weights
