"""Text templates for common licenses and license notices, labelled by SPDX identifier.

Square brackets mark a required phrase that distinguishes a license from similar ones; a match must contain it in
full and without gaps. The full texts of the longer licenses are stored in ``license_texts``, as officially published.
"""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The software
is provided "as is" and the author disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software."""

BSD_CONDITIONS = """[Redistribution] and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

APACHE_HEADER = """Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
[GNU {name}] Public License as published by the Free Software Foundation, either version [{version}] of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but without any
warranty; without even the implied warranty of merchantability or fitness for a particular purpose."""

GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
[GNU Free Documentation] License, Version [{version}] or any later version published by the Free Software Foundation."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# GNU license name and version by SPDX identifier.
GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons license names by abbreviation, and the supported versions.
CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("3.0", "4.0")

# Older notices spell these conditions as separate words.
CC_LEGACY_SPELLINGS = {
    "ShareAlike": "Share Alike",
    "NoDerivatives": "No Derivative Works",
}


def _to_legacy_cc_name(name: str) -> str:
    return "-".join(
        CC_LEGACY_SPELLINGS.get(condition, condition) for condition in name.split("-")
    )


FULL_TEXT_TEMPLATES = tuple(
    Template(
        file.name.removesuffix(".txt"),
        file.read_text("utf-8").replace("[", "(").replace("]", ")"),
    )
    for file in sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
)

NOTICE_TEMPLATES = (
    Template("MIT", MIT),
    Template("MIT", "Released under the [MIT License]."),
    Template("MIT", "Licensed under the [MIT License]."),
    Template("ISC", ISC),
    Template("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}"),
    Template("Apache-2.0", APACHE_HEADER),
    Template("Apache-2.0", "Licensed under the [Apache] License, Version [2].0."),
    Template("MPL-2.0", MOZILLA_HEADER),
    Template(
        "MPL-1.1",
        "The contents of this file are subject to the [Mozilla] Public License Version [1.1].",
    ),
    *(
        Template(f"GFDL-{version}", GFDL_HEADER.format(version=version))
        for version in ("1.1", "1.2", "1.3")
    ),
    Template("Unlicense", UNLICENSE),
    Template("CC0-1.0", "[CC0] 1.0 Universal Public Domain Dedication."),
    Template("LicenseRef-All-Rights-Reserved", "[All rights reserved]."),
    *(
        Template(spdx_id, notice.format(name=name, version=version))
        for spdx_id, (name, version) in GNU_LICENSES.items()
        for notice in (
            GNU_HEADER,
            "Licensed under the [GNU {name}] Public License, version [{version}].",
        )
    ),
    *(
        Template(f"CC-{abbreviation}-{version}", notice)
        for abbreviation, name in CC_LICENSES.items()
        for version in CC_VERSIONS
        for notice in (
            f"Licensed under [CC {abbreviation} {version}].",
            f"Licensed under a Creative Commons [{name} {version}] International License.",
            f"Creative Commons [{_to_legacy_cc_name(name)} {version}] License.",
        )
    ),
)

# One-line SPDX tags in source files. Only the first license in a compound expression is detected.
SPDX_TEMPLATES = tuple(
    Template(spdx_id, f"[SPDX-License-Identifier: {spdx_id}]")
    for spdx_id in sorted(
        {template.license for template in FULL_TEXT_TEMPLATES + NOTICE_TEMPLATES}
        | {"0BSD", "MIT-0", "Zlib"}
    )
)

TEMPLATES = FULL_TEXT_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES
