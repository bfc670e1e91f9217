"""Templates for license detection: license names, standard headers and distinctive passages."""

from typing import NamedTuple

# Identifier for "all rights reserved" notices. Any license grant in the same file takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"


class LicenseTemplate(NamedTuple):
    """A template text and the SPDX identifier of its license."""

    license: str
    text: str


# License names as they appear in one-line notices.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache 2 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero", "CC0"],
    PROPRIETARY: ["All rights reserved"],
}
# GNU licenses as (short name, full name, version), followed by the Creative Commons conditions and variants.
_GNU = [
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
]
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Standard headers and grant clauses, quoted from the published license texts.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""
_PASSAGES = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [_BSD, f"{_BSD} {_BSD_WARRANTY}"],
    "BSD-3-Clause": [
        f"{_BSD} {_BSD_ENDORSEMENT}",
        f"{_BSD} {_BSD_ENDORSEMENT} {_BSD_WARRANTY}",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common open licenses and "all rights reserved" notices."""
    license_texts = {
        spdx_id: [*names, *_PASSAGES.get(spdx_id, [])]
        for spdx_id, names in _NAMES.items()
    }
    for abbrev, name, version in _GNU:
        notices = [
            f"{name}, version {version}",
            f"{name} v{float(version)}",
            f"GNU {abbrev} v{version}",
        ]
        header = _GNU_HEADER.format(name=name, version=version)
        license_texts[f"{abbrev}-{float(version)}"] = [
            *notices,
            f"{abbrev}v{version}",
            header,
        ]
    for abbrev in _CREATIVE_COMMONS:
        conditions = "-".join(_CONDITIONS[code] for code in abbrev.split("-"))
        license_texts[f"CC-{abbrev}-4.0"] = [
            f"CC {abbrev} 4.0",
            f"Creative Commons {conditions} 4.0 International License",
        ]
    return [
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in license_texts.items()
        for text in [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    ]
