"""Default phrases and notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template.

    Templates in a ``family`` have similar wording, so only the best match at a location is kept.
    """

    label: str
    family: str
    text: str


# Maps phrases that explicitly name a license to its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation"
)
_GNU_NAMES = {
    "gpl": "General Public License",
    "lgpl": "Lesser General Public License",
    "agpl": "Affero General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Short notices and opening grant clauses of common public licenses.
TEMPLATES = (
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    Template("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("proprietary", "proprietary", "All rights reserved"),
    *(
        Template(label, "gnu", text)
        for label, name in _GNU_NAMES.items()
        for text in (f"licensed under the GNU {name}", _GNU_GRANT.format(name))
    ),
    *(
        Template(f"cc-{code}", "creative commons", text)
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for text in (
            f"Licensed under CC {code} 4.0",
            f"under a Creative Commons {name} License",
        )
    ),
)
