"""Hand-written detection rules for software, content and data licenses.

Each line has a label, prefilter keywords (a match must contain at least one), and a regular expression. Patterns run
on lowercased words separated by single spaces with punctuation removed, so "GPL-2.0" becomes ``gpl 2 0``. Three macros
keep them short: ``LIC`` matches either spelling of "license", ``VER`` an optional "version" or "v" before a number, and
``GAP`` up to twelve arbitrary words.
"""

PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |ver |v ?)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
}

# Negated license mentions. These must take priority over the license name they contain.
NEGATION_RULES = """
denied  licensed,licenced       (?:not|no longer) LICd under (?:the |an? )?(?:gnu )?(?:general public|[^ ]+)(?: LIC)?
denied  incompatible            incompatible with the (?:gnu )?(?:[al]?gpl(?:v[23])?|general public LIC)
"""

# Excerpts from license texts and their standard headers.
LICENSE_TEXT_RULES = """
mit                 sublicense      to use copy modify merge publish distribute sublicense and or sell copies
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 substantial     shall be included in all copies or substantial portions of the software
x11                 consortium      the name of the x consortium shall not be used in advertising
isc                 fee             for any purpose with or without fee is hereby granted provided that the above copyright
0bsd                fee             for any purpose with or without fee is hereby granted the software is provided
bsd                 redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause        endorse         neither the name of GAPmay be used to endorse or promote products
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear  patent          no express or implied LICs to any party s patent rights are granted by this LIC
apache-2.0          compliance      apache LIC VER2 0 the LIC you may not use this file except in compliance
apache-2.0          asf             LICd to the apache software foundation asf under one or more contributor LIC agreements
apache-1.1          apache          this product includes software developed by the apache software foundation
gpl-2.0-or-later    gnu             gnu general public LIC as published by GAPversion 2 (?:of the LIC )?or at your option
gpl-3.0-or-later    gnu             gnu general public LIC as published by GAPversion 3 (?:of the LIC )?or at your option
gpl-1.0-or-later    gnu             gnu general public LIC as published by GAPversion 1 (?:of the LIC )?or at your option
lgpl-2.0-or-later   gnu             gnu library general public LIC as published by GAPversion 2 of the LIC or
lgpl-2.1-or-later   lesser          gnu lesser general public LIC as published by GAPversion 2 1 of the LIC or
lgpl-3.0-or-later   lesser          gnu lesser general public LIC as published by GAPversion 3 of the LIC or
agpl-3.0-or-later   affero          gnu affero general public LIC as published by GAPversion 3 of the LIC or
gfdl                invariant       with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
mpl-1.1             mozilla         the contents of this file are subject to the mozilla public LIC version 1 1
epl                 eclipse         the accompanying program is provided under the terms of this eclipse public LIC
cddl                cddl            include this cddl header in each file
zlib                misrepresented  the origin of this software must not be misrepresented
bsl-1.0             executable      solely in the form of machine executable object code generated by a source language
unlicense           unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0             waived          (?:has|have) waived all copyright and related or neighbou?ring rights
beerware            beer            you think this stuff is worth it you can buy me a beer
json                evil            the software shall be used for good not evil
blessing            blessing        in place of a legal notice here is a blessing
postgresql          fee             without fee and without a written agreement is hereby granted
hpnd                supporting      both that copyright notice and this permission notice appear in supporting documentation
ofl-1.1             font            neither the font software nor any of its individual components
fsfap               royalty         with or without modification are permitted in any medium without royalty
fsful               unlimited       the free software foundation gives unlimited permission to copy
ncsa                deal            to deal with the software without restriction
unicode             unicode         obtaining a copy of the unicode data files and any associated documentation
openssl             openssl         this product includes software developed by the openssl project
php                 php             this product includes php(?: software)? freely available from
psf-2.0             psf             this LIC agreement is between the python software foundation psf
artistic            artistic        maintains some semblance of artistic control over the development
perl                perl            under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
fair                instrument      usage of the works is permitted provided that this instrument is retained
proprietary         prohibited      unauthori[sz]ed (?:copying|reproduction|distribution) GAPis strictly prohibited
proprietary         reproduced      no part of this (?:publication|book|document|work|website) may be reproduced
proprietary         rewritten       this material may not be published broadcast rewritten or redistributed
"""

# URLs where licenses are published.
LICENSE_URL_RULES = """
cc-by          creativecommons  creativecommons org licenses by [1-4] [05]
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons  creativecommons org licenses by (?:nc nd|nd nc)
cc0-1.0        creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0     apache           (?:apache org licenses license|opensource org licenses? apache) 2 0
gpl            gnu              gnu org (?:licenses|copyleft) gpl
gpl-2.0        gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gnu              gnu org licenses gpl 3 0
lgpl           gnu              gnu org (?:licenses lgpl|copyleft lesser)
lgpl-2.1       gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       gnu              gnu org licenses lgpl 3 0
agpl-3.0       gnu              gnu org licenses agpl
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit
isc            opensource       opensource org licenses? isc
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
mpl-2.0        mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:2 0|v20)
bsl-1.0        boost            boost org license 1 0
unlicense      unlicense        unlicense org
odbl-1.0       opendatacommons  opendatacommons org licenses odbl
odc-by-1.0     opendatacommons  opendatacommons org licenses by
pddl-1.0       opendatacommons  opendatacommons org licenses pddl
ofl-1.1        sil              scripts sil org ofl
lppl           lppl             latex project org lppl
"""

# Names and identifiers that specify a version or variant.
EXACT_NAME_RULES = """
gpl-1.0             general             (?:gnu )?general public LIC (?:gpl )?VER1(?: 0)?
gpl-2.0             general             (?:gnu )?general public LIC (?:gpl )?VER2(?: 0)?
gpl-3.0             general             (?:gnu )?general public LIC (?:gpl )?VER3(?: 0)?
gpl-2.0             gnu                 version 2 of the gnu general public LIC
gpl-3.0             gnu                 version 3 of the gnu general public LIC
gpl-2.0             gpl,gplv2,gpl2      gpl(?: VER|v?)2(?: 0)?(?: only)?
gpl-3.0             gpl,gplv3,gpl3      gpl(?: VER|v?)3(?: 0)?(?: only)?
gpl-2.0-or-later    later               (?:(?:gnu )?general public LIC VER|gpl VER|gplv?)2(?: 0)? or (?:any )?later
gpl-3.0-or-later    later               (?:(?:gnu )?general public LIC VER|gpl VER|gplv?)3(?: 0)? or (?:any )?later
lgpl-2.0            library             (?:gnu )?library general public LIC VER2(?: 0)?
lgpl-2.0            lesser              (?:gnu )?lesser general public LIC (?:lgpl )?VER2(?: 0)?
lgpl-2.1            lesser              (?:gnu )?lesser general public LIC (?:lgpl )?VER2 1
lgpl-3.0            lesser              (?:gnu )?lesser general public LIC (?:lgpl )?VER3(?: 0)?
lgpl-2.0            lgpl,lgplv2,lgpl2   lgpl(?: VER|v?)2(?: 0)?
lgpl-2.1            lgpl,lgplv2,lgpl2   lgpl(?: VER|v?)2 1
lgpl-3.0            lgpl,lgplv3,lgpl3   lgpl(?: VER|v?)3(?: 0)?
lgpl-2.1-or-later   later               (?:(?:gnu )?lesser general public LIC VER|lgpl VER|lgplv?)2 1 or later
lgpl-3.0-or-later   later               (?:(?:gnu )?lesser general public LIC VER|lgpl VER|lgplv?)3(?: 0)? or later
agpl-1.0            affero,agpl         (?:affero general public LIC|agpl) VER1(?: 0)?
agpl-3.0            affero              (?:gnu )?affero general public LIC (?:agpl )?VER3(?: 0)?
agpl-3.0            agpl,agplv3,agpl3   agpl(?: VER|v?)3(?: 0)?
agpl-3.0-or-later   later               (?:(?:gnu )?affero general public LIC VER|agpl VER|agplv?)3(?: 0)? or later
gfdl-1.1            documentation,gfdl  (?:free documentation LIC|gfdl) VER1 1
gfdl-1.2            documentation,gfdl  (?:free documentation LIC|gfdl) VER1 2
gfdl-1.3            documentation,gfdl  (?:free documentation LIC|gfdl) VER1 3
apache-1.0          apache              apache (?:software )?LIC VER1 0
apache-1.1          apache              apache (?:software )?LIC VER1 1
apache-2.0          apache              apache (?:software |public )?LIC VER2(?: 0)?
apache-2.0          apache              apache VER2(?: 0)? LICd?
apache-2.0          apache              (?:LIC|identifier|under(?: the)?) apache VER2 0
mit                 spdx                spdx license identifier mit
mit-0               mit                 (?:spdx license identifier mit 0|mit no attribution|mit 0 LIC)
isc                 spdx                spdx license identifier isc
zlib                spdx                spdx license identifier zlib
0bsd                bsd,0bsd            (?:0bsd|bsd zero clause|zero clause bsd)
bsd-1-clause        bsd                 (?:bsd 1 clause|(?:1|one) clause bsd)
bsd-2-clause        bsd                 (?:bsd (?:2|two) clause|(?:2|two) clause bsd)
bsd-2-clause        bsd,freebsd         (?:simplified bsd|freebsd) LIC
bsd-2-clause-patent bsd                 bsd 2 clause (?:plus )?patent
bsd-3-clause        bsd                 (?:bsd (?:3|three) clause|(?:3|three) clause bsd)
bsd-3-clause        bsd                 (?:new|modified|revised) bsd LIC
bsd-3-clause-clear  bsd                 (?:bsd 3 clause clear|clear bsd LIC)
bsd-4-clause        bsd                 (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LIC)
mpl-1.0             mozilla,mpl         (?:mozilla public LIC|mpl) VER1 0
mpl-1.1             mozilla,mpl         (?:mozilla public LIC|mpl) VER1 1
mpl-2.0             mozilla,mpl         (?:mozilla public LIC|mpl) VER2(?: 0)?
npl-1.1             netscape,npl        (?:netscape public LIC|npl) VER1 1
epl-1.0             eclipse,epl         (?:eclipse public LIC|epl) VER1 0
epl-2.0             eclipse,epl         (?:eclipse public LIC|epl) VER2 0
cpl-1.0             common,cpl          (?:common public LIC|cpl) VER1 0
cddl-1.0            distribution,cddl   (?:common development and distribution LIC|cddl) VER1 0
cddl-1.1            distribution,cddl   (?:common development and distribution LIC|cddl) VER1 1
eupl-1.1            european,eupl       (?:european union public LIC|eupl) VER1 1
eupl-1.2            european,eupl       (?:european union public LIC|eupl) VER1 2
artistic-1.0        artistic            artistic (?:LIC )?VER1 0
artistic-2.0        artistic            artistic (?:LIC )?VER2 0
afl-2.1             academic,afl        (?:academic free LIC|afl) VER2 1
afl-3.0             academic,afl        (?:academic free LIC|afl) VER3 0
osl-2.1             software,osl        (?:open software LIC|osl) VER2 1
osl-3.0             software,osl        (?:open software LIC|osl) VER3 0
ecl-2.0             educational,ecl     (?:educational community LIC|ecl) VER2 0
apsl-2.0            apple,apsl          (?:apple public source LIC|apsl) VER2 0
bsl-1.0             boost,bsl           (?:boost software LIC|bsl) VER1 0
busl-1.1            business,busl       (?:business source LIC|busl) VER1 1
sspl-1.0            server,sspl         (?:server side public LIC|sspl) VER1(?: 0)?
elastic-2.0         elastic,elv2        (?:elastic LIC VER2(?: 0)?|elv2)
upl-1.0             permissive,upl      (?:universal permissive LIC|upl) VER1 0
lppl-1.3            latex,lppl          (?:latex project public LIC|lppl) VER1 3[abc]?
ofl-1.1             font,ofl            (?:open font LIC|ofl) VER1 1
zpl-2.1             zope,zpl            (?:zope public LIC|zpl) VER2 1
php-3.01            php                 php LIC VER3 01
psf-2.0             python,psf          (?:python software foundation LIC|psf LIC) VER2(?: 0)?
cecill-2.1          cecill              cecill (?:LIC )?VER2 1
cecill-b            cecill              cecill b
cecill-c            cecill              cecill c
mulanpsl-2.0        mulan,mulanpsl      (?:mulan permissive software LIC|mulan ?psl) VER2(?: 0)?
blueoak-1.0.0       oak,blueoak         (?:blue oak model LIC|blueoak) VER1 0 0
cern-ohl-p-2.0      cern                cern (?:ohl p VER2|open hardware LIC VER2 permissive)
cern-ohl-w-2.0      cern                cern (?:ohl w VER2|open hardware LIC VER2 weakly reciprocal)
cern-ohl-s-2.0      cern                cern (?:ohl s VER2|open hardware LIC VER2 strongly reciprocal)
cc-by               cc                  cc by [1-4] [05]
cc-by-sa            cc                  cc by sa
cc-by-nd            cc                  cc by nd
cc-by-nc            cc                  cc by nc
cc-by-nc-sa         cc                  cc by nc sa
cc-by-nc-nd         cc                  cc by nc nd
cc-by               attribution         creative commons attribution
cc-by-sa            attribution         (?:creative commons )?attribution share ?alike
cc-by-nd            attribution         (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc            attribution         (?:creative commons )?attribution non ?commercial
cc-by-nc-sa         attribution         (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd         attribution         (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by               namensnennung       creative commons namensnennung
cc-by-sa            namensnennung       (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung       (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa            partage             (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc            commerciale         (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by               commons             creative commons (?:atribución|reconocimiento)
cc-by-sa            commons             creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc            commons             creative commons (?:atribución|reconocimiento) no ?comercial
cc0-1.0             cc0,commons         (?:cc0(?: 1 0)?(?: universal)?|creative commons zero)
odbl-1.0            database,odbl       (?:open database LIC|odbl)
odc-by-1.0          commons,odc         (?:open data commons attribution LIC|odc by)
pddl-1.0            dedication          public domain dedication and LIC
cdla-permissive     permissive          (?:community data LIC agreement|cdla) permissive
cdla-sharing        sharing             (?:community data LIC agreement|cdla) sharing
ogl-uk-3.0          government,ogl      (?:open government LIC|ogl uk) VER3(?: 0)?
etalab-2.0          ouverte,etalab      (?:licence ouverte|etalab) VER2 0
dl-de-by-2.0        datenlizenz         datenlizenz deutschland namensnennung VER2 0
dl-de-zero-2.0      datenlizenz         datenlizenz deutschland zero VER2 0
polyform-nc         polyform            polyform non ?commercial
polyform-sb         polyform            polyform small business
polyform-shield     polyform            polyform shield
classpath-exception classpath           classpath exception
llvm-exception      llvm                llvm exceptions?
gcc-exception       gcc                 gcc runtime library exception
commons-clause      commons             commons clause LIC condition
"""

# License family names that do not specify a version.
FAMILY_NAME_RULES = """
gpl          gnu            gnu general public license
apache       apache         apache license
cc-by        cc             cc by
mit          mit            mit license
gpl          gnu            gnu (?:general public licence|public LIC|gpl)
gpl          gpl            (?:gpl LICd?|under the gpl)
gpl          générale       licence publique générale gnu
gpl          pública        licencia pública general (?:de )?gnu
lgpl         lesser,library (?:gnu )?(?:lesser|library) general public LIC
lgpl         lgpl           lgpl
agpl         affero         (?:gnu )?affero (?:general public LIC|gpl)
agpl         agpl           agpl
gfdl         gnu,gfdl       (?:gnu free documentation LIC|gnu fdl|gfdl)
apache       apache         apache (?:licence|software LIC|lizenz)
mit          mit            mit (?:licence|LICd|style LIC)
mit          mit            (?:LICd|released|distributed|available) under (?:the )?mit
mit          mit            (?:sous licence|bajo (?:la )?licencia) mit
mit          expat          expat LIC
x11          x11            x11 LIC
bsd          bsd            bsd (?:style |like )?LICd?
isc          isc            isc LIC
mpl          mozilla        mozilla public LIC
epl          eclipse        eclipse public LIC
edl          eclipse        eclipse distribution LIC
cddl         distribution   common development and distribution LIC
eupl         european       european union public LIC
artistic     artistic       (?:perl|clarified) artistic LIC
afl          academic       academic free LIC
bsl-1.0      boost          boost software LIC
busl         business       business source LIC
sspl         server         server side public LIC
ms-pl        microsoft      microsoft public LIC
ms-rl        microsoft      microsoft reciprocal LIC
ipl          ibm            ibm public LIC
qpl          q              q public LIC
rpl          reciprocal     reciprocal public LIC
cpal         attribution    common public attribution LIC
nasa         nasa           nasa open source agreement
ncsa         ncsa           ncsa open source LIC
zlib         zlib           zlib (?:libpng )?LIC
openssl      openssl        openssl LIC
openldap     openldap       openldap public LIC
postgresql   postgresql     postgresql LIC
psf          python         python software foundation LIC
ruby         ruby           ruby LIC
vim          vim            vim LIC
w3c          w3c            w3c (?:software|document) (?:and document )?(?:notice and )?LIC
ftl          freetype       freetype (?:project )?LIC
sleepycat    sleepycat      sleepycat (?:public )?LIC
lppl         latex          latex project public LIC
ofl          font           open font LIC
ogl          government     open government LIC
lal          art            (?:free art LIC|licence art libre)
cecill       cecill         cecill
unlicense    unlicense      the unlicense
wtfpl        wtfpl          wtfpl
beerware     beer,beerware  beer ?ware LIC
hippocratic  hippocratic    hippocratic LIC
openrail     openrail,rail  open ?rail m
"""

# Rights notices that do not name a specific license.
NOTICE_RULES = """
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
creative-commons     commons       creative commons
creative-commons     reserved      some rights reserved
public-domain        domain        (?:is in|released into|dedicated to|placed in(?:to)?) the public domain
public-domain        gemeinfrei    gemeinfrei
proprietary          confidential  (?:proprietary and confidential|confidential and proprietary)
eula                 agreement     end user LIC agreement
non-commercial       only          for non ?commercial (?:use|purposes) only
research-only        only          for (?:academic|research) (?:use|purposes) only
"""

# The priority is also the confidence, in percent, that the text is under the matched license.
RULE_TABLES_BY_PRIORITY = {
    100: NEGATION_RULES,
    95: LICENSE_TEXT_RULES,
    90: LICENSE_URL_RULES,
    80: EXACT_NAME_RULES,
    60: FAMILY_NAME_RULES,
    40: NOTICE_RULES,
}
