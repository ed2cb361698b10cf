"""Notice templates used by the licence scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label and its notice text. Brackets mark the key phrases required for a match."""

    label: str
    text: str


# Short phrases that explicitly name a licence.
BASE_PHRASES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard notices and opening clauses of widely used licences.
NOTICES = (
    Template(
        "agpl-3", "licensed under the [GNU Affero General Public License, version 3]"
    ),
    Template(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free "
        "Software Foundation, either [version 3] of the License",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("apache-2", "www.[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "licensed under [CC BY-ND]"),
    Template("cc-by-sa", "licensed under [CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template("lgpl", "the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy of this] "
        "software and associated documentation files",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered] software [released into the public domain]",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
