"""Tags, element names and headings that identify boilerplate around an article."""

import re

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())

# Keywords in classes, ids, roles and labels: English, then German, French and Spanish.
BOILERPLATE_WORDS = """
    ad ads adsense adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    banner cookie cookies consent gdpr notice alert alertdialog dialog popup modal overlay paywall
    newsletter subscribe signup login search nav navbar navigation menu menubar breadcrumb
    breadcrumbs pagination pager toolbar topbar masthead header footer foot contentinfo copyright
    sidebar side aside complementary widget rail related recommended trending popular share sharing
    social tags comment comments reply replies disqus
    werbung anzeige anzeigen seitenleiste kopfzeile fusszeile kommentar kommentare
    publicite commentaire commentaires
    publicidad anuncio anuncios comentario comentarios""".split()

# Prefixes and suffixes that form compounds with those keywords, as in `topnav` and `commentlist`.
_MARKER_PREFIXES = (
    "top bottom left right main sub site page global primary user reader leser".split()
)
_CONTAINER_SUFFIXES = """area bar block box button buttons container form item links list panel section slot
    thread unit wrap wrapper""".split()

# Full-heading patterns for comment sections and for promos that link to other pages.
_COMMENT_TITLES = (
    r"(?:(?:readers?'?|user|your|all) )?comments?|replies|(?:leave|add|post) a (?:comment|reply)",
    r"join the (?:conversation|discussion)|[0-9]+ (?:responses?|thoughts?)(?: (?:to|on) [“\"].*)?",
    r"(?:leser)?kommentare|commentaires|comentarios",
)
_PROMO_TITLES = (
    r"(?:related|similar|more|popular|recommended) (?:articles|posts|stories|links)|related",
    r"read (?:more|next|also)|you (?:may|might) also like|most read|share(?: this(?: \w+)?)?",
    r"advertisement|sponsored|newsletter|mehr zum thema|à lire aussi|artículos relacionados",
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_DESCRIPTOR = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_BOILERPLATE_MARKER = re.compile(
    rf"(?:{'|'.join(_MARKER_PREFIXES)})?({'|'.join(BOILERPLATE_WORDS)})"
    rf"(?:{'|'.join(_CONTAINER_SUFFIXES + BOILERPLATE_WORDS)})?"
)
_COMMENT_TITLE = re.compile(
    rf"(?:[0-9]+ )?(?:{'|'.join(_COMMENT_TITLES)})(?: ?\([0-9]+\))?:?"
    r"|(?:discussion|responses) ?\([0-9]+\)",
    re.IGNORECASE,
)
_PROMO_TITLE = re.compile(rf"(?:{'|'.join(_PROMO_TITLES)}):?", re.IGNORECASE)


def tokenize_names(names: str) -> set[str]:
    """Split an element's names into lowercase words, ignoring page descriptors like `has-sidebar`."""
    return {
        word.lower() for word in _NAME_WORD.findall(_PAGE_DESCRIPTOR.sub("", names))
    }


def find_boilerplate_markers(words: set[str]) -> set[str]:
    """Return the `BOILERPLATE_WORDS` found in `words`, either alone or in compounds."""
    return {match[1] for match in map(_BOILERPLATE_MARKER.fullmatch, words) if match}


def is_comments_heading(heading: str) -> bool:
    """Return whether a heading introduces a comment section."""
    return bool(_COMMENT_TITLE.fullmatch(heading))


def is_promo_heading(heading: str) -> bool:
    """Return whether a heading introduces ads or links to other pages."""
    return bool(_PROMO_TITLE.fullmatch(heading))
