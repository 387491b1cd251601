"""Templates for common licence notices."""

from __future__ import annotations

from typing import NamedTuple

# Licence usage categories, ordered from least to most restrictive.
USAGES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """One ``wording`` of a licence. Phrases in braces are required and must match contiguously."""

    license: str
    usage: str
    wording: str


# SPDX identifier, usage category, and name variants that follow phrases like "licensed under".
_NAMES = [
    ("MIT", "permissive", ["the {MIT License}"]),
    ("ISC", "permissive", ["the {ISC License}"]),
    (
        "Apache-2.0",
        "permissive",
        ["the {Apache} License, Version {2.0}", "{Apache 2.0}"],
    ),
    (
        "BSD-2-Clause",
        "permissive",
        ["the {BSD 2-Clause} License", "the {2-Clause BSD} License"],
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ["the {BSD 3-Clause} License", "the {3-Clause BSD} License"],
    ),
    ("MPL-2.0", "copyleft", ["the {Mozilla Public License}, version {2.0}"]),
    ("CC0-1.0", "public_domain", ["{CC0} 1.0"]),
    ("Unlicense", "public_domain", ["the {Unlicense}"]),
]
_GNU = [
    ("GPL", "General Public", ["2.0", "3.0"]),
    ("LGPL", "Lesser General Public", ["2.1", "3.0"]),
    ("AGPL", "Affero General Public", ["3.0"]),
    ("GFDL", "Free Documentation", ["1.3"]),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]
# Clauses used to build the BSD licence templates.
_BSD_CONDITIONS = (
    "{Redistribution and use} in source and binary forms, with or without modification, {are "
    "permitted} provided that the following conditions are met: 1. Redistributions of source code "
    "{must retain} the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form {must reproduce} the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution"
)
_BSD_ADVERTISING = (
    "All {advertising materials} mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "{endorse or promote} products derived from this software without specific prior written "
    "permission"
)
# Notices that grant or reserve rights without using the phrase "licensed under".
_GRANTS = [
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "permissive", f"{_BSD_CONDITIONS}. 3. {_BSD_ENDORSEMENT}"),
    Template(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CONDITIONS}. 3. {_BSD_ADVERTISING}. 4. {_BSD_ENDORSEMENT}",
    ),
    Template(
        "BSL-1.0",
        "permissive",
        "Permission is hereby granted, {free of charge}, to any {person or organization} obtaining "
        "a copy of the software and {accompanying documentation} covered by this license",
    ),
    Template(
        "Zlib",
        "permissive",
        "Permission is granted {to anyone} to use this software for any purpose, {including "
        "commercial applications}, and to alter it and redistribute it freely",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is {subject to} the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software {for any purpose with or "
        "without fee} is hereby granted, {provided that} the above copyright notice",
    ),
    Template(
        "Unlicense",
        "public_domain",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    Template(
        "LicenseRef-Public-Domain", "public_domain", "{dedicated to the public domain}"
    ),
    Template(
        "LicenseRef-Public-Domain", "public_domain", "{released into the public domain}"
    ),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "{All rights reserved}"),
]


def build_standard_templates() -> tuple[Template, ...]:
    """Build notice, SPDX tag and grant templates for common software and content licences."""
    licenses, templates = list(_NAMES), list(_GRANTS)
    for abbrev, title, versions in _GNU:
        for version in versions:
            spdx_id, name = f"{abbrev}-{version}", f"the {{GNU {title} License}}"
            aliases = [f"{name}, version {{{version}}}", f"{{{abbrev}}} {{{version}}}"]
            licenses.append((spdx_id, "copyleft", aliases))
            publisher = "as published by the Free Software Foundation"
            header = f"{name} {publisher}, either {{version {version}}}"
            templates.append(
                Template(spdx_id, "copyleft", f"under the terms of {header}")
            )
    for abbrev, title, usage in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            aliases = [
                f"{{CC {abbrev} {version}}}",
                f"a Creative {{Commons {title} {version}}}",
            ]
            licenses.append((f"CC-{abbrev}-{version}", usage, aliases))
    for spdx_id, usage, aliases in licenses:
        templates += [
            Template(spdx_id, usage, f"licensed {{under}} {alias}") for alias in aliases
        ]
        templates.append(
            Template(spdx_id, usage, f"{{SPDX-License-Identifier: {spdx_id}}}")
        )
    return tuple(templates)
