"""Text templates for detecting common licenses: one-line notices, standard headers and grants."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and a reference text. Matching ignores case and punctuation."""

    license: str
    text: str


_NOTICES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

_GNU_NAMES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

COMMON_LICENSES = (
    *(
        LicenseTemplate(name, f"{verb} under {title}")
        for name, titles in _NOTICES.items()
        for title in titles
        for verb in ("Licensed", "Released", "Distributed", "Available")
    ),
    *(LicenseTemplate(name, f"SPDX-License-Identifier: {name}") for name in _NOTICES),
    *(
        LicenseTemplate(name, GNU_HEADER.format(*parts))
        for name, parts in _GNU_NAMES.items()
    ),
    LicenseTemplate("MIT", MIT_GRANT),
    LicenseTemplate("Apache-2.0", APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", ISC_GRANT),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER),
    LicenseTemplate("Unlicense", UNLICENSE_GRANT),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
