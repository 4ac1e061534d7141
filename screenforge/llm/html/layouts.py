"""Generate annotated synthetic pages from common layout components, for training without manual labels.

Sites use semantic tags, descriptive class names, unnamed divs or layout tables, and some class names are
deliberately misleading. The text is a placeholder, since the model only uses its length.
"""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenforge.llm.html.dom import LABEL_ATTRIBUTE
from screenforge.llm.html.markup import CUES
from screenforge.llm.kernels import make_value_udf

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_NAMES = (
    "",
    "",
    "row",
    "container",
    "site-content",
    "main",
    "layout has-sidebar",
    "with-nav",
)


def generate_layout_pages(
    spark: SparkSession, n_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` rows of annotated ``html``, each seeded by its ``page_id``."""
    page_udf = make_value_udf(
        lambda: lambda seed: _SyntheticSite(seed).page(), "string"
    )
    seeds = spark.range(first_seed, first_seed + n_pages).toDF("page_id")
    return seeds.select(
        "page_id", F.lit("").alias("url"), page_udf(F.col("page_id")).alias("html")
    )


class _SyntheticSite(random.Random):
    """Seeded generator that picks a site's markup conventions and builds a page that follows them."""

    def page(self) -> str:
        self.uses_tags, self.uses_names = self.choices(
            [(1, 1), (1, 0), (0, 1), (0, 0)], [9, 3, 6, 2]
        )[0]
        before = self._some(
            {
                "notice": 0.3,
                "header": 0.6,
                "navigation": 0.7,
                "advert": 0.4,
                "form": 0.1,
            }
        )
        after = self._some({"advert": 0.2, "form": 0.15, "footer": 0.9, "notice": 0.15})
        column = (
            self._some({"navigation": 0.15})
            + self._article()
            + self._some({"sidebar": 0.2, "comment": 0.35})
        )
        if self._chance(0.08):
            return self._article()
        if (self.uses_tags or self.uses_names) and self._chance(0.05):
            return before + after
        if self.uses_tags and self._chance(0.35):
            column = f"<main>{column}</main>"
        columns = [
            self._some({"sidebar": 0.15}),
            self._wrap(column),
            self._some({"sidebar": 0.4}),
        ]
        if not self.uses_tags and self._chance(0.2):
            return f"{before}<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>{after}"
        body = self._wrap(before + self._wrap("".join(columns)) + after)
        return f"<form>{body}</form>" if self._chance(0.02) else body

    def _chance(self, probability: float) -> bool:
        return self.random() < probability

    def _text(self, median_words: int, sigma: float = 0.6) -> str:
        return "x" * max(1, round(6 * median_words * self.lognormvariate(0, sigma)))

    def _link(self, median_words: int) -> str:
        return f'<a href="/">{self._text(median_words)}</a>'

    def _links(self, median_words: int) -> str:
        links = [self._link(median_words) for _ in range(self.randint(2, 6))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _loose(self, text: str) -> str:
        return self.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]).format(
            text
        )

    def _wrap(self, inner_html: str) -> str:
        while self._chance(0.3):
            inner_html = f'<div class="{self.choice(_WRAPPER_NAMES) * self.uses_names}">{inner_html}</div>'
        return inner_html

    def _some(self, probabilities: dict[str, float]) -> str:
        return "".join(
            self._clutter(kind)
            for kind, probability in probabilities.items()
            if self._chance(probability)
        )

    def _clutter(self, kind: str, is_marked: bool = False) -> str:
        has_tag = (
            kind in _SEMANTIC_TAGS
            and (self.uses_tags or kind == "form")
            and self._chance(0.85)
        )
        is_named = (
            self._chance(0.95 if self.uses_names else 0.3 * self.uses_tags) or is_marked
        )
        class_name = (
            self.choice(CUES[kind].split())
            if is_named and not (has_tag and self._chance(0.6))
            else ""
        )
        if class_name and self._chance(0.15):
            class_name += "-" + self.choice(CUES["content"].split())
        tag = _SEMANTIC_TAGS[kind] if has_tag else "div"
        inner_html = self._clutter_content(kind)
        if "<" not in inner_html and not has_tag and self._chance(0.3):
            tag = "p"
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="0">{inner_html}</{tag}>'

    def _clutter_content(self, kind: str) -> str:
        heading = f"<h3>{self._text(2)}</h3>" * self._chance(0.6)
        match kind:
            case "navigation":
                return self._links(1)
            case "header":
                brand = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}", "{}"])
                brand = brand.format(self.choice([self._link, self._text])(2))
                return (
                    brand
                    + self._loose(self._text(7)) * self._chance(0.4)
                    + self._some({"navigation": 0.5})
                )
            case "footer":
                return self._loose(self._text(14, 0.8)) + self._links(2) * self._chance(
                    0.4
                )
            case "sidebar":
                teasers = "".join(
                    self._loose(self._text(25))
                    for _ in range(self.choice([0, 0, 1, 1, 3]))
                )
                return (
                    heading
                    + teasers
                    + self._links(5) * (not teasers or self._chance(0.6))
                )
            case "comment":
                return heading + "".join(
                    self._comment() for _ in range(self.randint(1, 5))
                )
            case _:
                return self._loose(
                    self._text(14, 0.8) + f" {self._link(2)}" * self._chance(0.35)
                )

    def _comment(self) -> str:
        tag = "article" if self.uses_tags and self._chance(0.3) else "div"
        outer_class, inner_class = self.choice(
            [("comment", "comment-body"), ("comment", "text"), ("", "")]
        )
        author = self._loose(self.choice([self._link, self._text])(2)) * self._chance(
            0.7
        )
        body = f"<p>{self._text(30, 0.9)}</p>"
        if self._chance(0.5):
            body = f'<div class="{inner_class * self.uses_names}">{body}</div>'
        return f'<{tag} class="{outer_class * self.uses_names}">{author}{body}</{tag}>'

    def _article(self) -> str:
        median_words = self.choice([3, 15, 40, 40, 70, 70])
        paragraph_fmt = self.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        blocks = [
            self._block(paragraph_fmt, median_words)
            for _ in range(int(self.lognormvariate(1.5, 1)) + 1)
        ]
        if self._chance(0.15):
            blocks = [
                f"<section>{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, len(blocks), 3)
            ]
        for kind in ("advert", "sidebar", "form", "notice", "navigation"):
            if self._chance(0.12):
                blocks.insert(
                    self.randint(0, len(blocks)), self._clutter(kind, is_marked=True)
                )
        body = "".join(blocks)
        if self._chance(0.3):
            body = f'<div class="{"entry-content" * self.uses_names}">{body}</div>'

        level = self.choices([1, 2], [7, 1])[0]
        title = f"<h{level}>{self._text(8)}</h{level}>" * self._chance(0.88)
        if self.uses_tags and self._chance(0.15):
            title = f"<header>{title}</header>"
        tail = "".join(
            self._clutter(kind, is_marked=True)
            for kind in ("footer", "comment")
            if self._chance(0.12)
        )
        tag = (
            self.choices(["article", "main", "div"], [7, 2, 1])[0]
            if self.uses_tags
            else "div"
        )
        class_name = (
            self.choice(CUES["content"].split()) * self.uses_names * self._chance(0.85)
        )
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="1">{title}{body}{tail}</{tag}>'

    def _block(self, paragraph_fmt: str, median_words: int) -> str:
        match self.choices(
            ["paragraph", "heading", "list", "table", "inset", "link"],
            [40, 4, 2, 1, 2, 1],
        )[0]:
            case "heading":
                return f"<h2>{self._text(5)}</h2>"
            case "list":
                items = (
                    self._text(7) + self._link(2) * self._chance(0.2)
                    for _ in range(self.randint(2, 5))
                )
                return f"<ul><li>{'<li>'.join(items)}</ul>"
            case "table":
                return f"<table>{''.join(f'<tr><td>{self._text(2)}<td>{self._text(2)}' for _ in range(3))}</table>"
            case "inset":
                return f"<blockquote>{self._loose(self._text(20))}</blockquote>"
            case "link":
                return paragraph_fmt.format(f"{self._text(1)} {self._link(5)}")
            case _:
                return paragraph_fmt.format(
                    self._text(median_words, 1.2)
                    + f" {self._link(2)}" * self._chance(0.15)
                )
