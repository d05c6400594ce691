"""Licence notice templates used by the licence scanner.

Square brackets mark key phrases, which must match word for word. Matching ignores case and punctuation.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice's label and standard wording."""

    label: str
    wording: str

    def parts(self) -> list[str]:
        """Split the wording into optional text (even indices) and key phrases (odd indices)."""
        return re.split(r"[\[\]]", self.wording)


# Phrases that identify a licence family wherever they appear.
PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# The opening text of public licences and of the notices recommended by their stewards.
NOTICES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, [are permitted]"
        " provided that the following conditions are met",
    ),
    Template(
        "cc-attribution", "licensed under a [Creative Commons Attribution] License"
    ),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation;"
        " either [version 2] of the License",
    ),
    Template("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation,"
        " either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]"
        " is hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
