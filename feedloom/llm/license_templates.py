"""Notices by which authors put a work under a licence, and passages that open full licence texts.

Braces hold the words that tell a licence from its relatives. They must stand in a text word for
word; the other words of a template may be changed in part.
"""

from __future__ import annotations

from itertools import product

_ATTRIBUTION = {
    "by": [()],
    "by-sa": [("sa",)],
    "by-nc": [("nc",)],
    "by-nd": [("nd",)],
    "by-nc-sa": [("nc", "sa"), ("sa", "nc")],
    "by-nc-nd": [("nc", "nd"), ("nd", "nc")],
}
_SPELLINGS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"),
}
_GNU = {
    "gpl-2.0": ("General Public License", "GPL", "2", "June 1991"),
    "gpl-3.0": ("General Public License", "GPL", "3", "29 June 2007"),
    "lgpl-2.0": ("Library General Public License", "LGPL", "2", "June 1991"),
    "lgpl-2.1": ("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "lgpl-3.0": ("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "agpl-3.0": ("Affero General Public License", "AGPL", "3", "19 November 2007"),
}
#: Licences that notices call by one name.
_NAMED = {
    "apache-2.0": ("Apache 2.0", "Apache-2.0"),
    "mit": ("MIT", "MIT"),
    "isc": ("ISC", "ISC"),
    "bsd": ("BSD", "BSD"),
    "bsd-2-clause": ("BSD 2-Clause", "BSD-2-Clause"),
    "bsd-3-clause": ("BSD 3-Clause", "BSD-3-Clause"),
    "mpl-2.0": ("Mozilla Public License 2.0", "MPL-2.0"),
    "epl-2.0": ("Eclipse Public License 2.0", "EPL-2.0"),
    "bsl-1.0": ("Boost Software License 1.0", "BSL-1.0"),
    "zlib": ("zlib", "Zlib"),
    "unlicense": ("Unlicense", "Unlicense"),
    "cc0-1.0": ("CC0 1.0", "CC0-1.0"),
}
_OTHER = {
    "apache-2.0": [
        "Licensed under the {Apache} License, {Version 2.0}",
        "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, {v. 2.0}",
        "{Mozilla Public License Version 2.0} 1. Definitions",
    ],
    "epl-2.0": ["made available under the terms of the {Eclipse Public License 2.0}", "{Eclipse Public License - v 2.0}"],
    "cc0-1.0": ["{CC0 1.0 Universal}", "dedicated to the public domain under {CC0 1.0}"],
    "unlicense": ["This is free and unencumbered software {released into the public domain}"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of {this software and "
        "associated documentation files}, to deal in the Software without restriction"
    ],
    "bsd": [
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "bsd-3-clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote "
        "products derived from this software} without specific prior written permission"
    ],
    "isc": [
        "Permission to {use, copy, modify, and/or distribute this software for any purpose} with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "zlib": [
        "Permission is granted to anyone to {use this software for any purpose, including commercial applications}, "
        "and to alter it and redistribute it freely"
    ],
    "bsl-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of {the software "
        "and accompanying documentation covered by this license}"
    ],
}


def _creative_commons():
    for code, orders in _ATTRIBUTION.items():
        names = ["-".join(("Attribution", *x)) for order in orders for x in product(*map(_SPELLINGS.get, order))]
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            label = f"cc-{code}-{version}".rstrip("-")
            kind = {"": "", "4.0": " International", "3.0": " Unported"}.get(version, " Generic")
            for name in names:
                yield label, f"This work is licensed under a {{Creative Commons {name} {version}}}{kind} License"
                yield label, f"{{Creative Commons {name} {version}}}{kind}"
            yield label, f"Licensed under {{CC {code} {version}}}"
            if version:
                yield label, f"SPDX-License-Identifier: {{CC-{code}-{version}}}"


def _gnu():
    for label, (name, short, version, date) in _GNU.items():
        for v in (f"version {version}", f"v{version}"):
            yield label, f"This work is licensed under the {{GNU {name}, {v}}}"
            yield label, f"Licensed under the {{{short} {v}}}"
            yield label, f"Licensed under the GNU {{{short} {v}}}"
        yield label, f"Licensed under the {{{short}v{version}}}"
        yield label, f"Licensed under the {{{short} {version}}}"
        yield label, f"SPDX-License-Identifier: {{{short}-{version}}}"
        terms = "redistribute it and/or modify it under the terms of the"
        yield label, (
            f"{terms} {{GNU {name}}} as published by the Free Software Foundation; "
            f"either {{version {version}}} of the License, or (at your option) any later version"
        )
        yield label, f"{terms} {{GNU {name} version {version}}} as published by the Free Software Foundation"
        yield label, f"{{GNU {name} Version {version}, {date}}}"
        yield label.split("-")[0], f"This work is licensed under the {{GNU {name}}}"


def _named():
    for label, (name, identifier) in _NAMED.items():
        yield label, f"Released under the {{{name}}} License"
        yield label, f"Licensed under the {{{name}}} License"
        yield label, f"SPDX-License-Identifier: {{{identifier}}}"


def common_templates() -> dict[str, list[str]]:
    """Templates of common licences by label."""
    found: dict[str, list[str]] = {label: list(texts) for label, texts in _OTHER.items()}
    for label, text in (*_creative_commons(), *_gnu(), *_named()):
        if text not in found.setdefault(label, []):
            found[label].append(text)
    return found
