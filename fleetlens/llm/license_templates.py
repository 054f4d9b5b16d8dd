"""Standard licence notice templates, named by SPDX identifier where available."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class License:
    """A licence and the notice texts that identify it."""

    name: str
    category: str
    notices: tuple[str, ...]


def _license(name: str, category: str, *notices: str) -> License:
    return License(name, category, (f"SPDX-License-Identifier: {name}", *notices))


def _gnu_license(name: str, title: str, version: str) -> License:
    return _license(
        name,
        "copyleft",
        f"GNU {title}, version {version}",
        f"GNU {title} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version",
    )


def _creative_commons_license(terms: str, title: str, category: str) -> License:
    notices = f"CC {terms} 4.0", f"Creative Commons {title} 4.0"
    return _license(f"CC-{terms}-4.0", category, *notices)


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)

LICENSES = (
    _license("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    _license(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    _license(
        "MIT",
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    _license(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
    ),
    _license("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    _license("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    License("BSD", "permissive", (_BSD_GRANT,)),
    _license(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    _creative_commons_license("BY", "Attribution", "permissive"),
    _creative_commons_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _creative_commons_license("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    _creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    _creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
    _license(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    _gnu_license("GPL-2.0", "General Public License", "2"),
    _gnu_license("GPL-3.0", "General Public License", "3"),
    _gnu_license("LGPL-2.1", "Lesser General Public License", "2.1"),
    _gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    License("All-Rights-Reserved", "proprietary", ("All rights reserved",)),
)
