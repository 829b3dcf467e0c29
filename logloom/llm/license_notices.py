"""Default notice texts for license scanning."""

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)

# Short notices and boilerplate text of common licenses, keyed by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        "under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
        " version.",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
        " See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [
        "under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
        _BSD_TWO_CLAUSES,
    ],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        # Matching all three clauses outranks matching the first two, which would otherwise be reported as BSD-2-Clause.
        f"{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior written permission.",
        f"{_BSD_TWO_CLAUSES} 3. The name of the author may not be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": [
        "under the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-3.0": [
        "under the GNU Lesser General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
        " version.",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
