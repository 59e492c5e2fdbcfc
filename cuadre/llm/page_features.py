"""DOM node features for the content extraction model: markup, subtree text and page position."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from cuadre.llm.dom import BLOCK_TAGS, ROOT, TEXT, Tree
from cuadre.llm.tree_model import Forest

# Each feature has its own index range of this size, which exceeds its cardinality.
_VALUES_PER_FEATURE = 256
FEATURES_PER_NODE = 15
NUM_FEATURES = FEATURES_PER_NODE * _VALUES_PER_FEATURE

# Keywords in class names, ids and roles, ordered from boilerplate hints to main content hints.
_HINT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"comment(?!ary)|advert|sponsor|promo|cookie|consent|gdpr|newsletter|subscri|signup|related"
        r"|recommend|shar(e|ing)|social|crumb|banner|popup|modal|disqus|discussion|repl(y|ies)"
        r"|notice|pagina|copyright|byline|trending|popular|\b(ads?|adsense|adslot|adbox|pager)\b",
        r"side-?bar|menu|foot|masthead|widget|toolbar|topbar|login|search|legal|disclaimer|teaser"
        r"|complementary|contentinfo|respon(d|se)|feedback|alert"
        r"|\b(nav\w*|a?side|rail|meta|tags)\b",
        r"head|\b(top|hero)\b",
        r"article|content|story|entry|prose|\b(main|post|body|text)\b",
    )
]
# Classes such as "has-sidebar" or "comments-open" describe page state, not the element itself.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)((has|with|no|is|tag|category)[-_]\S+|\S+[-_](open|closed|free))\b"
)
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])|[\d_]+")
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate((TEXT, ROOT, *BLOCK_TAGS))}
_BOILERPLATE_TAG_IDS = [_TAG_IDS[tag] for tag in ("aside", "dialog", "footer", "nav")]
_SENTENCE_ENDS = frozenset('.!?…。"”»)')


class PageBatch:
    """A batch of HTML pages parsed into one forest, with text, page index and features per node."""

    def __init__(self, html_pages: Sequence[str | None]) -> None:
        trees = [Tree(html or "") for html in html_pages]

        def concat_field(field: str) -> list:
            return list(chain.from_iterable(getattr(tree, field) for tree in trees))

        tree_sizes = [len(tree.tags) for tree in trees]
        self.bounds = np.cumsum([0, *tree_sizes])
        self.page = np.repeat(np.arange(len(trees)), tree_sizes)
        self.texts = concat_field("texts")
        self.forest = Forest(
            concat_field("parents") + self.bounds[self.page],
            np.array(concat_field("depths")),
        )
        controls = np.zeros(len(self.page), np.int64)
        for offset, tree in zip(self.bounds, trees):
            for node, count in tree.controls.items():
                controls[offset + node] = count
        tags = np.array([_TAG_IDS[tag] for tag in concat_field("tags")])
        self.is_text = tags == _TAG_IDS[TEXT]
        self.features = self._features(
            tags, concat_field("names"), np.array(concat_field("linked")), controls
        )

    def _features(
        self,
        tags: np.ndarray,
        names: list[str],
        link_chars: np.ndarray,
        controls: np.ndarray,
    ) -> np.ndarray:
        parents = self.forest.parents
        is_text = self.is_text
        nodes = np.arange(len(tags))
        root = self.bounds[self.page]
        node_chars = np.array([len(text) for text in self.texts])
        node_prose_chars = node_chars - link_chars
        name_to_id = {
            name: name_id for name_id, name in enumerate(dict.fromkeys(names))
        }
        name_ids = np.array([name_to_id[name] for name in names])
        hints = np.array([_encode_hints(name) for name in name_to_id])[name_ids]
        is_h1 = tags == _TAG_IDS["h1"]
        node_stats = [
            node_chars,
            node_prose_chars,
            is_text,
            [text[-1:] in _SENTENCE_ENDS for text in self.texts],
            ["©" in text for text in self.texts],
            is_h1 * np.bincount(parents, node_prose_chars, len(tags)).astype(np.int64),
            np.isin(tags, [_TAG_IDS["article"], _TAG_IDS["main"]]),
            controls,
            np.ones_like(tags),
        ]
        subtree_stats = self.forest.subtree_sums(np.column_stack(node_stats))
        (
            chars,
            prose_chars,
            blocks,
            sentences,
            copyright_marks,
            h1_chars,
            landmarks,
            form_fields,
            subtree_size,
        ) = subtree_stats.T

        def argmax_per_page(scores: np.ndarray) -> np.ndarray:
            return np.lexsort((-scores, self.page))[root]

        def encode_position(target: np.ndarray) -> np.ndarray:
            """Encode position relative to ``target``: before, ancestor, self, descendant, after."""
            is_after = nodes >= target + subtree_size[target]
            return (
                (nodes + subtree_size > target) * 1
                + (nodes >= target)
                + (nodes > target)
                + is_after
            )

        # The article body is the element with the most non-link text in its own paragraphs.
        # Down-weight text in boilerplate markup so that a long comment isn't selected as the body.
        container = nodes.copy()
        is_boilerplate = np.isin(tags, _BOILERPLATE_TAG_IDS) | (
            (hints - 1).clip(0) & 3 > 0
        )
        for level in self.forest.levels:
            container[level] = np.where(
                blocks[level] > 1, level, container[parents[level]]
            )
            is_boilerplate[level] |= is_boilerplate[parents[level]]
        body_scores = np.bincount(
            container, node_prose_chars * np.where(is_boilerplate, 0.05, 1), len(tags)
        )
        body = argmax_per_page(body_scores)
        headline = argmax_per_page(is_h1 * (prose_chars + 1))
        body_pos = encode_position(body)
        headline_pos = np.where(is_h1[headline], encode_position(headline), 5)
        prose_offset = np.cumsum(node_prose_chars) - node_prose_chars
        headline_distance = (
            prose_offset - prose_offset[headline] - prose_chars[headline]
        )

        sibling_key = (parents * len(name_to_id) + name_ids) * len(_TAG_IDS) + tags
        _, sibling_group, sibling_counts = np.unique(
            sibling_key, return_inverse=True, return_counts=True
        )

        block_bin = np.where(is_text, 0, np.digitize(blocks, [0, 1, 2, 4, 10]))
        length_bin = np.digitize(chars, [1, 12, 30, 80, 200, 600])
        link_density_bin = np.digitize(
            1 - prose_chars / chars.clip(1), [0.01, 0.25, 0.5, 0.75, 0.99]
        )
        prose_ratio_bin = np.digitize(
            prose_chars / prose_chars[root].clip(1), [0.05, 0.2, 0.4, 0.6, 0.8, 0.999]
        )
        feature_columns = [
            np.where(is_text, len(_TAG_IDS) + tags[parents], tags),
            tags * 6 + headline_pos,
            (tags * 2 + (h1_chars > 0)) * 2 + (body_pos == 3),
            hints,
            hints * 2 + (h1_chars > 0),
            block_bin * 7 + length_bin,
            block_bin * 6 + link_density_bin,
            block_bin * 7 + prose_ratio_bin,
            block_bin * 5 + np.digitize(chars / blocks.clip(1), [15, 40, 90, 200]),
            block_bin * 4 + np.digitize(sentences / blocks.clip(1), [0.01, 0.55, 0.99]),
            (block_bin * 4 + np.digitize(sibling_counts[sibling_group], [2, 3, 6])) * 2
            + (hints > 0),
            (block_bin * 5 + body_pos) * 6 + headline_pos,
            (block_bin * 2 + (copyright_marks > 0)) * 2 + (form_fields > 0),
            (block_bin * 6 + headline_pos) * 4
            + np.digitize(headline_distance, [1, 80, 300]),
            (landmarks[root] > 0) * 2 + (landmarks > 0),
        ]
        return (
            np.column_stack(feature_columns)
            + np.arange(FEATURES_PER_NODE) * _VALUES_PER_FEATURE
        )


def _encode_hints(name: str) -> int:
    """Return 0 for a blank name, otherwise 1 plus a bitmask of the hint patterns it matches."""
    words = _WORD_BOUNDARY_PATTERN.sub(" ", _STATE_CLASS_PATTERN.sub("", name)).lower()
    bitmask = sum(
        1 << bit for bit, pattern in enumerate(_HINT_PATTERNS) if pattern.search(words)
    )
    return bool(name.strip()) + bitmask
