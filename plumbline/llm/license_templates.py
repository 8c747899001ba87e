"""Text templates for common licenses and license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's reference text and the keywords required for a match.

    The first keyword is used to prefilter documents, so it should be rare in ordinary prose.
    """

    license: str
    key_words: str
    text: str


# SPDX identifier -> (license name used in notices, keywords that distinguish it from similar licenses).
_NAMES = {
    "MIT": ("MIT License", "mit"),
    "ISC": ("ISC License", "isc"),
    "Apache-2.0": ("Apache License, Version 2.0", "apache 2"),
    "BSD-2-Clause": ("BSD 2-Clause License", "bsd 2"),
    "BSD-3-Clause": ("BSD 3-Clause License", "bsd 3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "mozilla 2"),
    "GPL-2.0": ("GNU General Public License, version 2", "gnu 2"),
    "GPL-3.0": ("GNU General Public License, version 3", "gnu 3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "gnu lesser 2"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "gnu lesser 3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "gnu affero 3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published
by the Free Software Foundation, either {} of the License, or (at your option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    LicenseTemplate("MIT", "permission sublicense", _MIT),
    LicenseTemplate("ISC", "permission fee", _ISC),
    LicenseTemplate("BSD-2-Clause", "redistribution binary", _BSD),
    LicenseTemplate(
        "BSD-3-Clause", "redistribution endorse", f"{_BSD} {_BSD_ENDORSEMENT}"
    ),
    LicenseTemplate("Unlicense", "unencumbered", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved rights", "All rights reserved."
    ),
    *(
        LicenseTemplate(spdx, f"license {keywords}", f"under the {name}")
        for spdx, (name, keywords) in _NAMES.items()
    ),
    *(
        LicenseTemplate(
            f"{spdx}-or-later",
            f"license later {keywords}",
            _GNU.format(*name.split(", ")),
        )
        for spdx, (name, keywords) in _NAMES.items()
        if name.startswith("GNU")
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0", f"licensed {name} 4", f"Licensed under {name} 4.0"
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
)
