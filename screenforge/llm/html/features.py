"""Language-independent features for the node classifier."""

import numpy as np

from screenforge.llm.html.dom import KINDS, Forest
from screenforge.llm.html.markup import CUES

_CONTENT_CUE = 1


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return feature columns keyed by name, each with one value per node."""
    subtree = _subtree_features(forest)
    features = (
        subtree
        | _tag_features(forest)
        | _cue_features(forest, subtree)
        | _position_features(forest, subtree)
    )
    for name in ("link_density", "page_share", "n_texts", "n_titles", "chars_per_tag"):
        features[f"parent_{name}"] = subtree[name][forest.parents]
    features["grandparent_page_share"] = features["parent_page_share"][forest.parents]
    return {name: column.astype(np.float32) for name, column in features.items()}


def _subtree_features(forest: Forest) -> dict[str, np.ndarray]:
    chars, link_chars, tags = map(
        forest.subtree_sums, (forest.chars, forest.link_chars, forest.tags)
    )
    n_texts = forest.subtree_sums(forest.kinds == KINDS["text"])
    non_link_chars = chars - link_chars
    return {
        "chars": chars,
        "n_texts": n_texts,
        "n_titles": forest.subtree_sums(forest.kinds == KINDS["title"]),
        "link_density": _ratio(link_chars, chars),
        "chars_per_tag": _ratio(non_link_chars, tags),
        "chars_per_text": _ratio(chars, n_texts),
        "page_share": _ratio(non_link_chars, non_link_chars[forest.roots]),
    }


def _tag_features(forest: Forest) -> dict[str, np.ndarray]:
    """One-hot encode each node's tag group. Text nodes use their parent element's group."""
    is_text = forest.kinds == KINDS["text"]
    kinds = np.where(is_text, forest.kinds[forest.parents], forest.kinds)
    return {f"is_{name}": kinds == kind_id for name, kind_id in KINDS.items()} | {
        "is_text": is_text
    }


def _cue_features(
    forest: Forest, subtree: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute the cues and subtree statistics of each node's nearest ancestor-or-self in each category.

    The statistics distinguish a real sidebar from a wrapper with a class such as ``has-sidebar``.
    """
    is_article = np.isin(forest.kinds, [KINDS["article"], KINDS["main"]])
    masks = {
        "clutter": forest.cues > _CONTENT_CUE,
        "content": forest.cues == _CONTENT_CUE,
        "article": is_article,
        "titled": subtree["n_titles"] > 0,
        "bulk": subtree["page_share"] > 0.5,
    }
    nodes = np.arange(len(forest.kinds))
    nearest = np.tile(nodes, (len(masks), 1))
    in_category = np.stack(list(masks.values()))
    for level in forest.levels():
        nearest[:, level] = np.where(
            in_category[:, level], level, nearest[:, forest.parents[level]]
        )

    features = {}
    for (name, mask), ancestors in zip(masks.items(), nearest):
        has_match = mask[ancestors]
        features[f"{name}_distance"] = np.where(
            has_match, forest.depths - forest.depths[ancestors], -1
        )
        features[f"{name}_page_share"] = np.where(
            has_match, subtree["page_share"][ancestors], -1
        )
        features[f"{name}_link_density"] = np.where(
            has_match, subtree["link_density"][ancestors], -1
        )
        features[f"{name}_titles"] = np.where(
            has_match, subtree["n_titles"][ancestors], -1
        )

    nearest_boilerplate, nearest_content, nearest_article = nearest[:3]
    n_content, n_articles = map(forest.subtree_sums, (masks["content"], is_article))
    return features | {
        **{
            f"in_{name}": forest.cues[nearest_boilerplate] >> bit & 1
            for bit, name in enumerate(CUES)
        },
        "content_is_nearer": nearest_content > nearest_boilerplate,
        "article_is_nearer": nearest_article > nearest_boilerplate,
        "n_content": n_content,
        "n_articles": n_articles,
        "page_content": n_content[forest.roots],
        "page_articles": n_articles[forest.roots],
    }


def _position_features(
    forest: Forest, subtree: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute depth, page position and sibling comparison features for each node."""
    parents = forest.parents
    roots = forest.roots
    n_nodes = len(forest.parents)
    has_next = forest.ends < forest.ends[parents]
    next_sibling = np.where(has_next, forest.ends, n_nodes)
    prev_sibling = np.full(n_nodes, n_nodes)
    prev_sibling[next_sibling[has_next]] = np.flatnonzero(has_next)
    n_siblings = np.bincount(parents[forest.depths > 0], minlength=n_nodes)[parents]
    _, groups, group_sizes = np.unique(
        parents * len(KINDS) + forest.kinds, return_inverse=True, return_counts=True
    )

    def sum_preceding_in_page(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    features = {
        "depth": forest.depths,
        "page_place": _ratio(
            sum_preceding_in_page(forest.chars), subtree["chars"][roots]
        ),
        "titles_before": sum_preceding_in_page(forest.kinds == KINDS["title"]),
        "page_titles": subtree["n_titles"][roots],
        "n_siblings": n_siblings,
        "like_siblings": _ratio(group_sizes[groups], n_siblings),
        "parent_share": _ratio(subtree["chars"], subtree["chars"][parents]),
    }
    for side, sibling in (("previous", prev_sibling), ("next", next_sibling)):
        for name in ("chars", "link_density"):
            features[f"{side}_{name}"] = np.append(subtree[name], -1)[sibling]
    return features


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
