"""Licence notice templates. Braces mark the key phrases required for a match."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. Scans count and locate the matches of ``base`` templates."""

    label: str
    text: str
    base: bool = False


# Phrases that restrict reuse wherever they appear in a document.
BASE_PHRASES = (
    Template("cc-by", "{CC BY}", base=True),
    Template("gpl", "{General Public License}", base=True),
    Template("reserved", "{All rights reserved}", base=True),
)

# Common short notices and the opening words of standard licence texts.
_NOTICES = (
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("mpl-2.0", "the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
    Template("gpl-2.0", "under the GNU {General Public License}, {version 2}"),
    Template("gpl-3.0", "under the GNU {General Public License}, {version 3}"),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template("agpl", "GNU {Affero General Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("cc0", "{CC0 1.0} Universal"),
)

# Creative Commons conditions other than attribution, mapped from code to full name.
_CONDITIONS = {
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
    "NC-ND": "NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS = (
    Template("cc-by", "{Creative Commons Attribution}"),
    *(
        Template(f"cc-by-{code.lower()}", "{" + variant + "}")
        for code, name in _CONDITIONS.items()
        for variant in (f"CC BY-{code}", f"Creative Commons Attribution-{name}")
    ),
)

_SPDX_TAGS = tuple(
    Template(label, "{SPDX-License-Identifier: " + label + "}")
    for label in dict.fromkeys(notice.label for notice in _NOTICES)
)

TEMPLATES = (*BASE_PHRASES, *_NOTICES, *_CREATIVE_COMMONS, *_SPDX_TAGS)
