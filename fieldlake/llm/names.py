"""Rule-based detection of person names using capitalisation and context.

A candidate is a sequence of capitalised words, including initials and particles such as "van der".
It is classified as a person if it follows a title, starts with a common given name, or has at least
two words and appears in a typical context: next to a verb of speaking or meeting, in a list of
people, or mid-sentence without an article. Organisation and place names are skipped. Most names
are therefore detected without a dictionary entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import regex

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, GIVEN, SURNAME)

# Common given names in the Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    FEMALE: """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary
        Monika Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Анна Екатерина Елена Ирина
        Мария Наталья Ольга Светлана Татьяна Αικατερίνη Ελένη Μαρία Σοφία""".split(),
    MALE: """Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James
        Javier John José Joseph Juan Klaus Luis Manuel Matthew Michael Michel Miguel Paul Peter
        Pierre Richard Robert Stefan Thomas William Wolfgang Александр Алексей Андрей Владимир
        Дмитрий Иван Михаил Николай Сергей Γεώργιος Δημήτριος Ιωάννης Νικόλαος""".split(),
}
# Titles that precede a name, grouped by the name kind they imply.
_TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа κυρία السيدة".split(),
    MALE: "Mr Herr Herrn Monsieur Señor Sr господин κύριος السيد".split(),
    GIVEN: "Dr Prof".split(),
}
# Chinese titles follow the name, which must begin with one of these common surnames.
_HAN_TITLES = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE}
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹彭肖田董袁潘蒋蔡杜叶"
    "苏魏吕丁沈姚卢姜崔谭陆汪范廖贾夏韦邹孟熊秦邱尹薛闫雷侯陶黎贺顾郝龚邵钱严覃戴孔汤"
)
# Lowercase particles that can appear within a name.
_PARTICLES = "van von der den ter de del della di da dos du la le bin ibn al el".split()
# Words indicating that the following capitalised sequence is an object or a place.
_NON_PERSON_PRECEDING_WORDS = frozenset(
    """the a an this these those our your their its my every any in at on into near via under across
    der die das den dem des ein eine einen einem einer im am le la les un une du au el los las
    una del en""".split()
)
# Words capitalised only at the start of a sentence or heading, plus weekday and month names.
_STOPWORDS = _NON_PERSON_PRECEDING_WORDS | frozenset(
    """i we you he she it they his her that there here and but or if so as of to by for from with
    about after before when while where why how who what which then now today yesterday tomorrow
    later however also not no yes all some is are was were be do does did has have had can could
    shall should would will may must please dear hello hi thanks ask call contact meet see
    monday tuesday wednesday thursday friday saturday sunday january february march april june july
    august september october november december""".split()
)
# Words that mark a candidate as an organisation, a place or the title of a work.
_NON_PERSON_WORDS = frozenset(
    """inc ltd llc corp company group bank university college school institute academy hospital
    museum library church council committee department ministry agency office court congress party
    union club society systems software services technologies labs studio press news times airlines
    motors hotel centre center street road avenue square park bridge station airport city county
    river lake sea ocean bay beach island islands mount mountain valley republic kingdom states
    north south east west new old great united national international general public royal san santa
    saint fort port license licence commons policy terms act law award prize cup war day""".split()
)
_ABSTRACT_NOUN_PATTERN = regex.compile(
    r"\w{3}(?:tion|sion|ment|ness|ity|ism|ology|ware|ung|heit|keit)s?$"
)
# Context words that typically precede or follow a person's name.
_PERSON_PRECEDING_WORDS = frozenset(
    """by with dear hello hi thanks thank ask asked call called contact meet met named told said
    says author signed regards sincerely mit avec con""".split()
)
_PERSON_FOLLOWING_WORDS = frozenset(
    """said says told asked replied wrote writes met spoke called signed joined married died lives
    works thinks explained added agreed arrived who whose sagte schrieb dit écrit dijo escribió
    сказал сказала""".split()
)
_PRONOUNS = {"she": FEMALE, "her": FEMALE, "he": MALE, "his": MALE}

_KIND_BY_NAME = {
    name.lower(): kind for kind, names in GIVEN_NAMES.items() for name in names
}
_KIND_BY_TITLE = {title: kind for kind, titles in _TITLES.items() for title in titles}

_NAME_WORD_PATTERN = (
    r"(?!\L<titles>\b) \p{Lu}[\p{L}\p{M}]* (?:['’-]\p{Lu}[\p{L}\p{M}]+)* (?<=\w\w)\b"
)
_REGEX_OPTIONS = {"flags": regex.VERBOSE | regex.V1, "titles": list(_KIND_BY_TITLE)}
_NAME_SEQUENCE_PATTERN = regex.compile(
    rf"""
    \b (?: (?P<title> \L<titles> ) \.?[ ] (?:\p{{Lu}}\.[ ] | \L<particles>[ ])* )?
    (?P<word> {_NAME_WORD_PATTERN} )
    (?: [ ] (?:\p{{Lu}}\.[ ])* (?:\L<particles>[ -]){{0,2}} (?P<word> {_NAME_WORD_PATTERN} ) )*
    """,
    particles=_PARTICLES,
    **_REGEX_OPTIONS,
)
_UNCASED_NAME_PATTERN = regex.compile(
    rf"""
    \b (?P<title> \L<titles> ) [ ] (?: (?P<given> [\p{{Arabic}}&&\p{{L}}]+ )[ ] )?
      (?P<surname> [\p{{Arabic}}&&\p{{L}}]+ )
    | (?P<surname> [{HAN_SURNAMES}] ) (?P<given> \p{{Han}}{{1,2}} )?? (?P<title> \L<han_titles> )
    """,
    han_titles=list(_HAN_TITLES),
    **_REGEX_OPTIONS,
)
_CAPITALISED_WORD_PATTERN = regex.compile(
    rf"\b (?: {_NAME_WORD_PATTERN} | [\p{{Arabic}}&&\p{{L}}]+ )", **_REGEX_OPTIONS
)
_PREVIOUS_WORD_PATTERN = regex.compile(r"(?r)(\w+)[,:]? ")
_NEXT_WORD_PATTERN = regex.compile(r",? (\w+)")
_LIST_SEPARATOR_PATTERN = regex.compile(r",? (?:(?:and|or|&|und|et|y|и) )?")
_PRONOUN_PATTERN = regex.compile(r"[^\p{Lu}\n]{0,80}?\b((?i:she|her|he|his))\b")

# Prefilter for texts that may contain a name. Arrow evaluates it much faster than the full regexes.
_TITLE_PATTERN = "|".join([rf"(?:{'|'.join(_KIND_BY_TITLE)})\.? ", *_HAN_TITLES])
PERSON_PREFILTER = rf"{_TITLE_PATTERN}|\p{{Lu}}[\pL\pM]+ (?:(?:{'|'.join(_PARTICLES)})[ -]){{0,2}}\p{{Lu}}"

_Span = tuple[int, int]
_MAX_NAME_WORDS = 4


def find_names(text: str) -> list[tuple[int, int, str]]:
    """Return the start, end and kind of each word in a person's name, sorted by position.

    Other capitalised occurrences of a detected name are also returned, unless the name is also a
    common word, such as "Will".
    """
    lowercase_words = {
        word.strip(",.;:!?") for word in set(text.split()) if word.islower()
    }
    kind_by_span = dict(
        [*_find_cased_names(text, lowercase_words), *_find_uncased_names(text)]
    )
    kind_by_word = {
        text[start:end].lower(): kind
        for (start, end), kind in reversed(kind_by_span.items())
    }
    if (
        unambiguous_names := kind_by_word.keys()
        - lowercase_words
        - _STOPWORDS
        - _NON_PERSON_WORDS
    ):
        for match in _CAPITALISED_WORD_PATTERN.finditer(text):
            if match[0].lower() in unambiguous_names:
                kind_by_span.setdefault(match.span(), kind_by_word[match[0].lower()])
    mentions: list[tuple[int, int, str]] = []
    for (start, end), kind in sorted(kind_by_span.items()):
        if not mentions or start >= mentions[-1][1]:
            mentions.append((start, end, kind))
    return mentions


def _find_cased_names(
    text: str, lowercase_words: set[str]
) -> Iterator[tuple[_Span, str]]:
    last_end = None
    for match in _NAME_SEQUENCE_PATTERN.finditer(text):
        for title, spans in _split_name_candidates(text, match):
            words = [text[start:end].lower() for start, end in spans]
            start, end = spans[0][0], spans[-1][1]
            in_list = last_end is not None and bool(
                _LIST_SEPARATOR_PATTERN.fullmatch(text, last_end, start)
            )
            if title or _is_person(text, (start, end), words, lowercase_words, in_list):
                last_end = end
                gender = _infer_gender(text, end, title, words[0])
                for span, word in zip(spans[:-1], words):
                    yield span, _KIND_BY_NAME.get(word, gender)
                yield spans[-1], SURNAME


def _split_name_candidates(
    text: str, match: regex.Match
) -> Iterator[tuple[str | None, list[_Span]]]:
    """Split a match on stopwords. The word after a title is never treated as a stopword."""
    spans, title = match.spans("word"), match["title"]

    def is_stopword(span: _Span) -> bool:
        return text[slice(*span)].lower() in _STOPWORDS and not (
            title and span == spans[0]
        )

    if title or len(spans) > 1:
        for is_stopword_group, (*group,) in groupby(spans, is_stopword):
            if title and group[0] == spans[0]:
                yield title, group
            elif not is_stopword_group and len(group) > 1:
                yield None, group


def _is_person(
    text: str, span: _Span, words: list[str], lowercase_words: set[str], in_list: bool
) -> bool:
    context_matches = _PREVIOUS_WORD_PATTERN.match(
        text, 0, span[0]
    ), _NEXT_WORD_PATTERN.match(text, span[1])
    prev_word, next_word = (
        match[1].lower() if match else None for match in context_matches
    )
    non_person_flags = (
        word in _NON_PERSON_WORDS or _ABSTRACT_NOUN_PATTERN.search(word)
        for word in words
    )
    if any(non_person_flags) or len(set(words)) < len(words):
        return False
    if words[0] in _KIND_BY_NAME:
        return True
    if (
        len(words) > _MAX_NAME_WORDS
        or prev_word in _NON_PERSON_PRECEDING_WORDS
        or lowercase_words.issuperset(words)
    ):
        return False
    if (
        in_list
        or prev_word in _PERSON_PRECEDING_WORDS
        or next_word in _PERSON_FOLLOWING_WORDS
    ):
        return True
    return (
        bool(prev_word)
        and lowercase_words.isdisjoint(words)
        and not text[slice(*span)].isupper()
    )


def _infer_gender(text: str, end: int, title: str | None, first_word: str) -> str:
    """Infer gender from a known given name, a title or a pronoun shortly after, in that order."""
    gender = _KIND_BY_NAME.get(first_word) or _KIND_BY_TITLE.get(title, GIVEN)
    if gender == GIVEN and (pronoun := _PRONOUN_PATTERN.match(text, end)):
        return _PRONOUNS.get(pronoun[1].lower(), GIVEN)
    return gender


def _find_uncased_names(text: str) -> Iterator[tuple[_Span, str]]:
    """Find names in uncased scripts, where they can only be detected by an adjacent title."""
    for match in () if text.isascii() else _UNCASED_NAME_PATTERN.finditer(text):
        if match["given"]:
            yield match.span("given"), (_KIND_BY_TITLE | _HAN_TITLES)[match["title"]]
        yield match.span("surname"), SURNAME
