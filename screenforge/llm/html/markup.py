"""Categories of HTML tags and attribute tokens. These are only cues; the model learns how to weight them."""

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor displayed as page text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is parsed as markup but excluded from the page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

TAG_GROUPS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
BLOCK_TAGS = {tag: group for group, tags in TAG_GROUPS.items() for tag in tags.split()}

# Tag names and class, id, role and itemprop tokens. The first cue indicates main text, the rest boilerplate.
CUES = {
    "content": "article articlebody main content post entry story body text prose",
    "navigation": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager skip toolbar",
    "header": "header masthead topbar logo brand branding",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay paywall",
    "comment": "comment comments commentlist reply replies respond responses discussion disqus",
    "form": "form search login signup newsletter subscribe share sharing social",
}

# A start tag implicitly closes the nearest open tag in the first list, unless one in the second list is nearer.
_HEADINGS = "h1 h2 h3 h4 h5 h6".split()
IMPLIED_ENDS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], ["td", "th"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    **dict.fromkeys(_HEADINGS, (_HEADINGS, ["div", "section", "article", "td"])),
}
