"""Templates for common licences by SPDX identifier: full texts, headers, titles and one-line notices."""

from __future__ import annotations

SPDX_TAG = "SPDX-License-Identifier:"

# GNU licences: SPDX identifier -> (variant, version, release date).
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}

# Creative Commons licence conditions, and the scope of each version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Names used for each licence in one-line notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0"],
    **{
        spdx: [
            f"the GNU {variant} Public License, version {version}",
            f"the {spdx.partition('-')[0]}v{version}",
        ]
        for spdx, (variant, version, _) in _GNU_LICENSES.items()
    },
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {name} {version} {scope} License",
        ]
        for code, name in _CC_CONDITIONS.items()
        for version, scope in _CC_VERSIONS.items()
    },
    "Unlicense": ["the Unlicense"],
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "This work is licensed under",
    "Released under",
    "Available under",
    "Distributed under the terms of",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)

_GNU_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the "
    "implied warranty of merchantability or fitness for a particular purpose. See the GNU {0} Public License for "
    "more details. You should have received a copy of the GNU {0} Public License along with this program."
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {} This software is provided by the copyright holders and "
    'contributors "as is" and any express or implied warranties, including, but not limited to, the implied '
    "warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of "
    "use, data, or profits; or business interruption) however caused and on any theory of liability, whether in "
    "contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage."
)

# The published text of each short licence, and the standard header of each long one.
STANDARD_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. The Software is provided "as is", without warranty of any '
        "kind, express or implied, including but not limited to the warranties of merchantability, fitness for a "
        "particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for "
        "any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, "
        "out of or in connection with the Software or the use or other dealings in the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "as is" basis, without warranties or '
        "conditions of any kind, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    **{
        spdx: _GNU_NOTICE.format(variant, version)
        for spdx, (variant, version, _) in _GNU_LICENSES.items()
    },
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary": "All rights reserved.",
}

# Titles of the long licences. These distinguish versions of a licence, whose bodies are mostly identical.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    **{
        spdx: "GNU {} Public License Version {}, {}".format(*metadata)
        for spdx, metadata in _GNU_LICENSES.items()
    },
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "CC0 1.0 Universal",
    **{
        f"CC-{code}-4.0": f"{name} 4.0 International"
        for code, name in _CC_CONDITIONS.items()
    },
}

# Paragraphs unique to one long licence, used to identify copies that omit the title.
_DISTINCTIVE_PARAGRAPHS = {
    "Apache-2.0": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
        "Sections 1 through 9 of this document."
    ),
    "GPL-3.0": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "LGPL-2.0": (
        "This is the first released version of the library GPL. It is numbered 2 because it goes with version 2 of "
        "the ordinary GPL."
    ),
    "LGPL-2.1": (
        "This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library "
        "Public License, version 2, hence the version number 2.1."
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below."
    ),
    "AGPL-3.0": '"This License" refers to version 3 of the GNU Affero General Public License.',
}

TEMPLATES = (
    *STANDARD_TEXTS.items(),
    *(
        (spdx, f"{STANDARD_TEXTS[spdx]} {_GNU_WARRANTY.format(variant)}")
        for spdx, (variant, *_) in _GNU_LICENSES.items()
    ),
    *_TITLES.items(),
    *_DISTINCTIVE_PARAGRAPHS.items(),
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"{label} {spdx}") for spdx in _NAMES for label in ("License:", SPDX_TAG)),
)
