"""Notices, opening clauses and full texts of common licences, keyed by SPDX identifier."""

from __future__ import annotations

import re
from importlib.resources import files


def _build_notices(*titles: str) -> list[str]:
    """Return the common one-line notices for each licence title."""
    prefixes = ("Licensed under", "This work is licensed under", "Released under")
    return [f"{prefix} {title}." for title in titles for prefix in prefixes]


def _build_gnu_notices(title: str, version: str) -> list[str]:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {title} as published by the Free Software Foundation, either version {version}"
        " of the License, or (at your option) any later version."
    )
    disclaimer = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR"
        f" PURPOSE. See the {title} for more details."
    )
    return [
        header,
        f"{header} {disclaimer}",
        *_build_notices(f"the {title}, version {version}"),
    ]


def _build_creative_commons_notices(code: str, terms: str) -> list[str]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {terms} 4.0 International License"
    )


_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code must"
    " retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

_LICENSE_NOTICES = {
    "MIT": [
        *_build_notices("the MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ],
    "Apache-2.0": [
        *_build_notices("the Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD-2-Clause": [*_build_notices("the BSD 2-Clause License"), _BSD_TEXT],
    "BSD-3-Clause": [
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be"
        " used to endorse or promote products derived from this software without specific prior"
        " written permission.",
    ],
    "ISC": [
        *_build_notices("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        *_build_notices("the Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

_NETWORK_CLAUSE = (
    "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other"
    " provision of this License, if you modify the Program, your modified version must prominently"
    " offer all users interacting with it remotely through a computer network (if your version"
    " supports such interaction) an opportunity to receive the Corresponding Source of your version"
    " by providing access to the Corresponding Source from a network server at no charge, through"
    " some standard or customary means of facilitating copying of software."
)
_CC_RESTRICTIONS = {
    "-NC": (
        "-NonCommercial",
        "NonCommercial means not primarily intended for or directed towards commercial advantage or"
        " monetary compensation. reproduce and Share the Licensed Material, in whole or in part,"
        " for NonCommercial purposes only.",
    ),
    "-ND": (
        "-NoDerivatives",
        "produce and reproduce, but not Share, Adapted Material.",
    ),
}


def _get_full_license_text(spdx_id: str) -> str:
    """Return the full-text template for a licence.

    The AGPL and the restricted Creative Commons licences are not verbatim: each is derived from
    the most similar licence by replacing the title and appending the distinguishing clauses.
    """
    if spdx_id == "AGPL-3.0":
        retitled_text = re.sub(
            r"(?i)GNU(?=\s+General)", "GNU Affero", _get_full_license_text("GPL-3.0")
        )
        return f"{retitled_text}\n{_NETWORK_CLAUSE}"
    for code, (title, clause) in _CC_RESTRICTIONS.items():
        if code in spdx_id:
            base_text = _get_full_license_text(spdx_id.replace(code, ""))
            retitled_text = re.sub(
                r"Attribution(?=\S*\s+4\.0)", f"Attribution{title}", base_text
            )
            return f"{retitled_text}\n{clause}"
    return (files("holdfast.llm") / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )


# Open licences often reserve rights too, so this label applies only when nothing else matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = {
    **{
        spdx_id: [
            *notices,
            f"SPDX-License-Identifier: {spdx_id}",
            _get_full_license_text(spdx_id),
        ]
        for spdx_id, notices in _LICENSE_NOTICES.items()
    },
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
