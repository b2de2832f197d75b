"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in short notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3 license"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3 license"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3 license"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
# Creative Commons licenses: one entry per combination of conditions and version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}
_LICENSE_NAMES |= {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"Creative Commons {full_name} {version} {edition} License",
    ]
    for code, full_name in _CC_CONDITIONS.items()
    for version, edition in _CC_EDITIONS.items()
}
_NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This software is provided under the {}",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# The standard header of each license, or the grant text for short licenses.
_GRANT_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"{_BSD_CLAUSES} 3. {_BSD_ENDORSEMENT_CLAUSE}",
    "BSD-4-Clause": f"{_BSD_CLAUSES} 3. {_BSD_ADVERTISING_CLAUSE} 4. {_BSD_ENDORSEMENT_CLAUSE}",
    "GPL-1.0": _GNU_HEADER.format("General", "1"),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Titles of licenses whose full text may omit the standard header.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = [
    *(
        (spdx_id, fmt.format(name))
        for spdx_id in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx_id]
        for fmt in _NOTICE_FORMATS
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *_TITLES.items(),
    *_GRANT_TEXTS.items(),
]
