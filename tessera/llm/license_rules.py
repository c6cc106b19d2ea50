"""What licence texts look like, as patterns over lower-case words parted by one space.

A line reads ``label; keyword; pattern``.  A pattern is only tried on texts that
hold its keyword.  Digits of versions are words of their own (``2.0`` is ``2 0``).
"""

#: Names of licences as texts mention them.
NAMES = r"""
apache-2.0; apache; apache(?: software)? licen[sc]e,?(?: version| v)? ?2(?: 0)?
apache-2.0; apache; apache(?: v)? ?2(?: 0)?(?: licen[sc]e)?
apache-1.1; apache; apache(?: software)? licen[sc]e(?: version)? 1 1
apache-1.0; apache; apache(?: software)? licen[sc]e(?: version)? 1 0
mit; mit licen; mit licen[sc]e
mit; mit style; mit style(?: licen[sc]e)?
mit; expat; expat licen[sc]e
mit-0; mit no attribution; mit no attribution(?: licen[sc]e)?
x11; x11; (?:mit )?x11(?: style)? licen[sc]e
bsd-4-clause; bsd; (?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?
bsd-3-clause; bsd; (?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?
bsd-2-clause; bsd; (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?
0bsd; bsd; (?:zero clause|0 clause) bsd(?: licen[sc]e)?|bsd zero clause(?: licen[sc]e)?|0bsd
bsd; bsd; bsd(?: style| type| like)? licen[sc]e
isc; isc licen; isc licen[sc]e
gpl-1.0; general public license; (?:gnu )?general public license(?: gpl)? (?:version |v)1(?: 0)?
gpl-2.0; general public license; (?:gnu )?general public license(?: gpl)? (?:version |v)2(?: 0)?
gpl-3.0; general public license; (?:gnu )?general public license(?: gpl)? (?:version |v)3(?: 0)?
gpl-2.0; gpl; (?:gnu )?gpl(?: version)?(?: v)? ?2(?: 0)?(?: only)?
gpl-3.0; gpl; (?:gnu )?gpl(?: version)?(?: v)? ?3(?: 0)?(?: only)?
gpl-2.0-or-later; gpl; (?:gnu )?gpl(?: version)?(?: v)? ?2(?: 0)? or(?: any)? later(?: version)?
gpl-3.0-or-later; gpl; (?:gnu )?gpl(?: version)?(?: v)? ?3(?: 0)? or(?: any)? later(?: version)?
gpl; general public license; gnu general public license
gpl; gpl; gnu gpl|gpl licen[sc]e
lgpl-2.0; library general public license; (?:gnu )?library general public license(?: lgpl)?(?: version| v)? ?2(?: 0)?
lgpl-2.1; lesser general public license; (?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?2 1
lgpl-3.0; lesser general public license; (?:gnu )?lesser general public license(?: lgpl)?(?: version| v)? ?3(?: 0)?
lgpl-2.1; lgpl; lgpl(?: version)?(?: v)? ?2 1
lgpl-3.0; lgpl; lgpl(?: version)?(?: v)? ?3(?: 0)?
lgpl; lgpl; (?:gnu )?lgpl
lgpl; general public license; (?:gnu )?(?:lesser|library) general public license
agpl-3.0; affero; (?:gnu )?affero general public license(?: agpl)?(?: version| v)? ?3(?: 0)?
agpl-3.0; agpl; agpl(?: version)?(?: v)? ?3(?: 0)?
agpl; affero; (?:gnu )?affero general public license
agpl; agpl; (?:gnu )?agpl
gfdl; free documentation license; (?:gnu )?free documentation license
gfdl; gfdl; gfdl(?: 1 [0-3])?
mpl-1.1; mozilla public; mozilla public licen[sc]e(?: version| v)? ?1 1
mpl-2.0; mozilla public; mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
mpl-2.0; mpl; mpl(?: version)?(?: v)? ?2(?: 0)?
mpl; mozilla public; mozilla public licen[sc]e
epl-1.0; eclipse public; eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
epl-2.0; eclipse public; eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
epl; eclipse public; eclipse public licen[sc]e
edl-1.0; eclipse distribution; eclipse distribution licen[sc]e(?: v)?(?: 1 0)?
cddl-1.0; common development; common development and distribution licen[sc]e(?: cddl)?(?: version)?(?: 1 0)?
cddl-1.1; cddl; cddl(?: version)? 1 1
cddl-1.0; cddl; cddl(?: version)?(?: 1 0)?
cpl-1.0; common public license; common public license(?: version)?(?: 1 0)?
cpal-1.0; common public attribution; common public attribution licen[sc]e(?: version)?(?: 1 0)?
eupl-1.1; european union public; european union public licen[sc]e(?: version| v)? ?1 1
eupl-1.2; european union public; european union public licen[sc]e(?: version| v)? ?1 2
eupl; european union public; european union public licen[sc]e
eupl; eupl; eupl(?: v)?(?: ?1 [0-2])?
artistic-1.0; artistic; artistic licen[sc]e(?: version)? 1(?: 0)?
artistic-2.0; artistic; artistic licen[sc]e(?: version)? 2(?: 0)?
artistic; artistic; (?:perl )?artistic licen[sc]e
bsl-1.0; boost; boost software licen[sc]e(?: version)?(?: 1 0)?
busl-1.1; business source; business source licen[sc]e(?: version)?(?: 1 1)?
sspl-1.0; server side public; server side public licen[sc]e(?: version| v)?(?: ?1)?
elastic-2.0; elastic license; elastic license(?: version| v)?(?: ?2(?: 0)?)?
cc0-1.0; cc0; (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1.0; commons zero; creative commons zero(?: v)?(?: ?1 0)?(?: universal)?
cc-by-nc-nd; cc by; cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa; cc by; cc by nc sa(?: [1-4] [05])?
cc-by-nc; cc by; cc by nc(?: [1-4] [05])?
cc-by-nd; cc by; cc by nd(?: [1-4] [05])?
cc-by-sa; cc by; cc by sa(?: [1-4] [05])?
cc-by; cc by; cc by(?: [1-4] [05])?
cc-by-nc-nd; creative commons; creative commons attribution non ?commercial no ?deriv(?:ative|ative work|ative works|atives|s)(?: [1-4] [05])?
cc-by-nc-sa; creative commons; creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc; creative commons; creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd; creative commons; creative commons attribution no ?deriv(?:ative|ative works|atives|s)(?: [1-4] [05])?
cc-by-sa; creative commons; creative commons attribution share ?alike(?: [1-4] [05])?
cc-by; creative commons; creative commons attribution(?: [1-4] [05])?
creative-commons; creative commons; creative commons licen[sc]e
unlicense; unlicense; (?:the )?unlicense
wtfpl; wtfpl; wtfpl
wtfpl; what the fuck you want; do what the fuck you want to public license
zlib; zlib; zlib(?: libpng)? licen[sc]e
libpng; libpng; libpng licen[sc]e
openssl; openssl; openssl licen[sc]e
python-2.0; python software; python software foundation licen[sc]e(?: version)?(?: 2)?
python-2.0; psf licen; psf licen[sc]e
php-3.01; php licen; php licen[sc]e(?: version)?(?: 3 0 ?1)?
ruby; ruby licen; ruby licen[sc]e
postgresql; postgresql licen; postgresql licen[sc]e
ofl-1.1; open font; (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
odbl-1.0; open database license; (?:odc )?open database license(?: odbl)?
odc-by-1.0; open data commons attribution; open data commons attribution licen[sc]e
pddl-1.0; public domain dedication; public domain dedication and licen[sc]e
ogl-3.0; open government; open government licen[sc]e(?: version| v)?(?: ?[1-3](?: 0)?)?
ms-pl; microsoft public; microsoft public licen[sc]e(?: ms pl)?
ms-rl; microsoft reciprocal; microsoft reciprocal licen[sc]e(?: ms rl)?
ncsa; illinois; university of illinois ncsa open source licen[sc]e
afl-3.0; academic free; academic free licen[sc]e(?: version| v)?(?: ?[1-3] [0-2])?
osl-3.0; open software license; open software license(?: version| v)?(?: ?[1-3] 0)?
w3c; w3c; w3c (?:software|document)(?: notice and)? licen[sc]e
upl-1.0; universal permissive; universal permissive licen[sc]e(?: version)?(?: 1 0)?
beerware; beer; beer ?ware licen[sc]e
proprietary; proprietary; proprietary(?: software)? licen[sc]e
public-domain; public domain; (?:in|into|to) the public domain
"""

#: Sentences that stand in the text of a licence itself.
SIGNATURES = r"""
mit; permission is hereby granted; permission is hereby granted free of charge to any person obtaining a copy of this software
mit; the above copyright notice; the above copyright notice and this permission notice shall be included in all copies
isc; permission to use copy; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd; permission to use copy; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd; redistribution and use; redistribution and use in source and binary forms with or without modification are permitted
bsd; redistributions of source code; redistributions of source code must retain the above copyright notice
bsd; redistributions in binary form; redistributions in binary form must reproduce the above copyright notice
bsd-3-clause; neither the name; neither the name of .{1,200}? may be used to endorse or promote products
bsd-4-clause; all advertising materials; all advertising materials mentioning features or use of this software must display
gpl; this program is free software; this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl; you should have received a copy; you should have received a copy of the gnu general public license along with
lgpl; this library is free software; this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl; you should have received a copy; you should have received a copy of the gnu lesser general public license along with
agpl; you should have received a copy; you should have received a copy of the gnu affero general public license along with
gpl-2.0-or-later; either version 2; either version 2 of the license or at your option any later version
gpl-3.0-or-later; either version 3; either version 3 of the license or at your option any later version
gfdl; permission is granted to copy; permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
apache-2.0; you may not use this file; you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0; without warranties or conditions; distributed on an as is basis without warranties or conditions of any kind either express or implied
mpl-2.0; source code form; this source code form is subject to the terms of the mozilla public license v 2 0
epl-2.0; accompanying materials; this program and the accompanying materials are made available under the terms of the eclipse public license
bsl-1.0; permission is hereby granted; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib; altered source versions; altered source versions must be plainly marked as such and must not be misrepresented
zlib; origin of this software; the origin of this software must not be misrepresented
unlicense; unencumbered software; this is free and unencumbered software released into the public domain
cc0-1.0; waived all copyright; waived all copyright and related or neighboring rights
cc-by; creativecommons org; https? creativecommons org licenses by [1-4] [05]
cc-by-sa; creativecommons org; https? creativecommons org licenses by sa [1-4] [05]
cc-by-nc; creativecommons org; https? creativecommons org licenses by nc [1-4] [05]
cc-by-nd; creativecommons org; https? creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa; creativecommons org; https? creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd; creativecommons org; https? creativecommons org licenses by nc nd [1-4] [05]
cc0-1.0; creativecommons org; https? creativecommons org publicdomain zero 1 0
mit; opensource org; https? (?:www )?opensource org licenses mit
gpl; gnu org; https? www gnu org licenses(?: old licenses)?(?: gpl)?(?: [1-3] 0)?
ofl-1.1; font software; the font software may be sold as part of a larger software package
beerware; buy me a beer; you can buy me a beer in return
wtfpl; you just do what; you just do what the fuck you want to
python-2.0; psf is making; psf is making python available to licensee on an as is basis
proprietary; confidential and proprietary; confidential and proprietary
proprietary; unauthorized; unauthorized (?:copying|reproduction|distribution|use)(?: of this (?:file|work|document))? (?:via any medium )?is strictly prohibited
proprietary; may not be reproduced; may not be reproduced distributed or transmitted in any form
proprietary; prior written permission; without the prior written permission of the (?:publisher|copyright holder|author)
"""

#: Phrases that are reported wherever they stand, whatever else covers them.
PHRASES = """
cc-by; cc by; cc by
gpl; general public license; general public license
reserved; all rights reserved; all rights reserved
"""
