"""Text templates for common licences: one-line notices, standard file headers and short licence texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text variant. A match must contain the phrase ``mark``, which disambiguates similar licences."""

    license: str
    text: str
    mark: str = ""


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "licensed under the",
    "released under",
    "released under the",
    "distributed under the terms of the",
    "available under the",
    "this work is licensed under a",
    "this work is licensed under the",
    "license",
)

# Maps each SPDX identifier to its category, followed by the names used for it in notices.
_KNOWN_LICENSES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "Zlib": ("permissive", "zlib License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, Version 2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("public_domain", "Creative Commons CC0 1.0"),
    "Unlicense": ("public_domain",),
}
# Creative Commons licences as (code, category, full name of the terms).
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_KNOWN_LICENSES |= {
    f"CC-{code}-{version}": (category, f"Creative Commons {terms} {version}")
    for code, category, terms in _CREATIVE_COMMONS_VARIANTS
    for version in ("3.0", "4.0")
}

LICENSE_CATEGORIES = {
    name: category for name, (category, *_) in _KNOWN_LICENSES.items()
} | {"Proprietary": "proprietary"}

# Published licence texts and file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not
be misrepresented; you must not claim that you wrote the original software."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} of the
License, or (at your option) any later version."""
_GNU_GRANTS = {
    license_id: f"{name} Public License as published by the Free Software Foundation, either version {version}"
    for license_id, name, version in (
        ("GPL-2.0", "GNU General", "2"),
        ("GPL-3.0", "GNU General", "3"),
        ("LGPL-2.1", "GNU Lesser General", "2.1"),
        ("LGPL-3.0", "GNU Lesser General", "3"),
        ("AGPL-3.0", "GNU Affero General", "3"),
    )
}

TEMPLATES = (
    Template("Proprietary", "All rights reserved", "All rights reserved"),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("Zlib", _ZLIB),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse or promote"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("Unlicense", _UNLICENSE),
    *(
        Template(license_id, _GNU.format(grant), grant)
        for license_id, grant in _GNU_GRANTS.items()
    ),
    *(
        Template(license_id, f"SPDX-License-Identifier: {license_id}", license_id)
        for license_id in _KNOWN_LICENSES
    ),
    *(
        Template(license_id, f"{prefix} {name}", f"{prefix.split()[-1]} {name}")
        for license_id, (_, *names) in _KNOWN_LICENSES.items()
        for name in (license_id, *names)
        for prefix in _NOTICE_PREFIXES
    ),
)
