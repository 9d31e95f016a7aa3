"""Templates for common licenses, keyed by SPDX ID: short texts, standard headers and titles."""

RIGHTS_RESERVED = "LicenseRef-Proprietary"

_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of"
    " the GNU {name} as published by the Free Software Foundation; either version {version} of"
    " the License, or (at your option) any later version. This {work} is distributed in the hope"
    " that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    " You should have received a copy of the GNU {name} along with this {work}."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS'
    " OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)


def _gnu_templates(
    name: str, spdx_id: str, version: str, date: str, work: str = "program"
) -> list[str]:
    return [
        _GNU_HEADER.format(work=work, name=name, version=version),
        f"GNU {name} Version {version}, {date}",
        f"Licensed under the GNU {name}, version {version}",
        f"SPDX-License-Identifier: {spdx_id}",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"This work is licensed under the Creative Commons {name} 4.0 International License",
        f"Licensed under CC {code} 4.0",
        f"SPDX-License-Identifier: CC-{code}-4.0",
    ]


def _named_license_templates(spdx_id: str, name: str, *texts: str) -> list[str]:
    return [*texts, f"Licensed under the {name}", f"SPDX-License-Identifier: {spdx_id}"]


TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "Affero General Public License", "AGPL-3.0", "3", "19 November 2007"
    ),
    "Apache-2.0": _named_license_templates(
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed"
        ' to in writing, software distributed under the License is distributed on an "AS IS"'
        " BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the"
        " License for the specific language governing permissions and limitations under the"
        " License.",
    ),
    "BSD-2-Clause": _named_license_templates(
        "BSD-2-Clause", "BSD 2-Clause License", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"
    ),
    "BSD-3-Clause": _named_license_templates(
        "BSD-3-Clause",
        "BSD 3-Clause License",
        f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu_templates("General Public License", "GPL-2.0", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General Public License", "GPL-3.0", "3", "29 June 2007"),
    "ISC": _named_license_templates(
        "ISC",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        ' permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR'
        " DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES"
        " OF MERCHANTABILITY AND FITNESS.",
    ),
    "LGPL-2.1": _gnu_templates(
        "Lesser General Public License",
        "LGPL-2.1",
        "2.1",
        "February 1999",
        work="library",
    ),
    "LGPL-3.0": _gnu_templates(
        "Lesser General Public License", "LGPL-3.0", "3", "29 June 2007", work="library"
    ),
    RIGHTS_RESERVED: ["All rights reserved."],
    "MIT": _named_license_templates(
        "MIT",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in"
        ' all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",'
        " WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "MPL-2.0": _named_license_templates(
        "MPL-2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": _named_license_templates(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
}
