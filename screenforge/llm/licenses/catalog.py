"""Catalog of supported licences, by SPDX identifier, and the phrases used to detect them."""

from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


class Notice(NamedTuple):
    """A normalised phrase, its licence label, and the confidence that a match indicates licence terms."""

    phrase: str
    label: str
    confidence: float


TAG_PHRASE = "spdx license identifier"

# Families of lowercase SPDX identifiers. Identifiers are assigned by longest prefix match,
# so "cc-by-nc-sa-4.0" maps to "cc-by-nc" and "gpl-3.0-or-later" maps to "gpl".
FAMILIES = {
    Terms.PUBLIC_DOMAIN: ("cc0", "unlicense", "0bsd", "wtfpl", "public-domain"),
    Terms.PERMISSIVE: (
        "mit",
        "apache",
        "bsd",
        "isc",
        "zlib",
        "bsl",
        "psf",
        "python",
        "cc-by",
        "odc-by",
    ),
    Terms.WEAK_COPYLEFT: ("lgpl", "mpl", "epl", "cddl", "artistic", "ofl"),
    Terms.COPYLEFT: ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    Terms.RESTRICTED: ("cc-by-nc", "cc-by-nd", "busl", "sspl"),
    Terms.RESERVED: ("reserved", "proprietary"),
}

# Exceptions that allow other code to link to copyleft code without inheriting its licence.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

CORE_NOTICES = (
    Notice("cc by", "cc-by", 0.7),
    Notice("general public license", "gpl", 0.9),
    Notice("all rights reserved", "reserved", 0.8),
)
NOTICES = (
    *CORE_NOTICES,
    Notice("cc by sa", "cc-by-sa", 0.9),
    Notice("cc by nc", "cc-by-nc", 0.9),
    Notice("cc by nd", "cc-by-nd", 0.9),
    Notice("cc0 1 0", "cc0", 0.9),
    Notice("creative commons attribution", "cc-by", 0.9),
    Notice("creative commons attribution sharealike", "cc-by-sa", 0.9),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 0.9),
    Notice("creative commons attribution noderivatives", "cc-by-nd", 0.9),
    Notice("lesser general public license", "lgpl", 0.9),
    Notice("library general public license", "lgpl", 0.9),
    Notice("affero general public license", "agpl", 0.9),
    Notice("gnu free documentation license", "gfdl", 0.9),
    Notice("gnu gpl", "gpl", 0.7),
    Notice("gplv2", "gpl", 0.7),
    Notice("gplv3", "gpl", 0.7),
    Notice("mit license", "mit", 0.9),
    Notice("mit licence", "mit", 0.9),
    Notice("permission is hereby granted free of charge to any person", "mit", 0.95),
    Notice("apache license", "apache", 0.9),
    Notice("apache licence", "apache", 0.9),
    Notice("bsd license", "bsd", 0.9),
    Notice("bsd 2 clause", "bsd", 0.9),
    Notice("bsd 3 clause", "bsd", 0.9),
    Notice("redistribution and use in source and binary forms", "bsd", 0.95),
    Notice("isc license", "isc", 0.9),
    Notice("boost software license", "bsl", 0.9),
    Notice("mozilla public license", "mpl", 0.9),
    Notice("eclipse public license", "epl", 0.9),
    Notice("european union public licence", "eupl", 0.9),
    Notice("open database license", "odbl", 0.9),
    Notice("business source license", "busl", 0.9),
    Notice("released into the public domain", "public-domain", 0.8),
    Notice("proprietary and confidential", "proprietary", 0.7),
)

_TERMS_OF_FAMILY = {
    family: terms for terms, families in FAMILIES.items() for family in families
}


def family_of(identifier: str) -> str:
    """Return the licence family of a lowercase identifier, or ``unknown`` if none matches."""
    name = identifier.removesuffix("+") + "-"
    return max(
        (family for family in _TERMS_OF_FAMILY if name.startswith(family + "-")),
        key=len,
        default="unknown",
    )


def terms_of(identifier: str) -> Terms:
    return _TERMS_OF_FAMILY.get(family_of(identifier), Terms.UNKNOWN)
