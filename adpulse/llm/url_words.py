"""The vocabulary by which URLs are judged: adult, gambling, pharmacy, piracy, loan, spam and advertising terms.

An entry lists the forms of one term, divided by blanks; they count as the same term.
TRADE and SOFT name the trade of their terms, since only terms of one trade add up.
"""

from __future__ import annotations


def _compounds(heads: str, tails: str) -> tuple[str, ...]:
    """Every head before every tail: as one word, and with what stands for a blank in addresses."""
    return tuple(" ".join(f"{head}{mark}{tail}" for mark in ("", "-", "_", "+", "%20")) for head in heads.split() for tail in tails.split())


_PORN = "porn porno xxx sex hentai milf erotic nude nudes"
_GAMES = "casino casinos poker slots roulette blackjack baccarat jackpot jackpots"
_BETS = "betting gambling bet bets"
_DRUGS = "pill pills med meds viagra cialis levitra kamagra xanax valium tramadol oxycontin adderall ambien modafinil phentermine steroids"

# Terms that mark a page by themselves, wherever they stand.
STRICT = (
    "porn porns porno pornos pornography pornographic pornografia pornographie", "pornstar pornstars", "hentai", "milf milfs", "blowjob blowjobs", "handjob handjobs",
    "cumshot cumshots", "creampie creampies", "gangbang gangbangs", "bukkake", "deepthroat", "camgirl camgirls", "camboy camboys", "camwhore camwhores",
    "sexcam sexcams", "youporn", "pornhub", "redtube", "xvideos", "xnxx", "xhamster", "spankbang", "chaturbate", "stripchat", "livejasmin",
    "brazzers", "bet365", "1xbet", "betway", "bwin", "unibet", "betfair", "pokerstars", "partypoker", "888casino", "888poker",
    "warez", "torrentz", "piratebay thepiratebay", "1337x", "rarbg", "crackz", "serialz",
    *_compounds(_PORN + " adult", "hub tube tubes video videos vids cam cams webcam webcams chat movie movies pic pics star stars toys clip clips dating shop"),
    *_compounds("free live hot amateur hardcore lesbian anal oral", "porn porno xxx sex nudes hentai"),
    *_compounds("free online live mobile", _GAMES), *_compounds(_GAMES, "online bonus bonuses vip spins"), *_compounds("free bonus", "spins"),
    *_compounds("cheap cheapest buy order discount", _DRUGS),
)
# Terms that name what a site deals in if they stand in its host; elsewhere they are soft.
TRADE = {
    "adult": (
        "xxx", "sex sexe sexo", "sexy", "nude nudes", "erotic erotica erotik", "escorts callgirl callgirls", "fetish fetishes", "bdsm", "hookup hookups", "swinger swingers",
        "stripper strippers striptease", "nsfw", "upskirt upskirts", "onlyfans", "rule34", *_compounds("adult", "x xx site sites film films pics photo photos gallery galleries")),
    "gambling": (
        "casino casinos kasino", "poker", "bets betting bettor bettors", "gambling gamble gambler gamblers", "jackpot jackpots", "roulette", "blackjack", "baccarat",
        "sportsbook sportsbooks", "bookie bookies bookmaker bookmakers", *_compounds("free online live sport sports football crypto bitcoin mobile", _BETS),
        *_compounds(_GAMES + " " + _BETS, "win wins winner winners tip tips odds site sites")),
    "pharmacy": (
        "viagra", "cialis", "levitra", "kamagra", "xanax", "tramadol", "phentermine", *_compounds("online generic diet slimming erection potency", _DRUGS),
        *_compounds("cheap discount canadian", "pharmacy pharmacies drugs drugstore"), *_compounds("penis male", "enlargement")),
    "piracy": ("nulled", *_compounds("serial license", "crack cracks"), *_compounds("torrent torrents", "download downloads")),
    "loans": ("payday", *_compounds("payday quick fast easy instant", "loan loans")),
    "spam": (
        "spam spams spammer spammers spamming", *_compounds("spam link content click", "farm farms"), *_compounds("buy cheap", "followers likes backlinks"),
        *_compounds("bulk mass", "mailer mailers"), *_compounds("replica fake", "watches rolex handbags"), "clickbait"),
    "advertising": (
        "adserver adservers adserv", "adclick adclicks", "doubleclick", "popunder popunders", "popads",
        *_compounds("ad ads", "track tracks tracker trackers tracking server servers serving click clicks network networks")),
}
# Terms that also stand in harmless addresses.
SOFT = {
    "adult": ("adult adults", "naked", "escort", "dating", "webcam webcams"),
    "gambling": ("bet", "slot slots", "wager wagers wagering", "bingo", "lottery lotteries lotto"),
    "pharmacy": ("pill pills", "meds", "steroid steroids"),
    "piracy": ("torrent torrents", "crack cracks cracked", "serial serials", "keygen keygens"),
    "loans": ("loan loans",),
    "spam": ("replica replicas",),
    "advertising": ("ads adverts",),
}
# Phrases in which a term of the lists above does not count.
HARMLESS = (
    *_compounds("adult adults", "education learning learner learners literacy school schools college care social health services nursing"), *_compounds("young older", "adult adults"),
    *_compounds("sex", "education ed ratio ratios offender offenders discrimination determination chromosome chromosomes trafficking"), *_compounds("same safe safer", "sex"),
    *_compounds("anti stop no report fight against", "spam"), *_compounds("spam", "filter filters filtering assassin prevention protection law laws policy report reports"),
    *_compounds("problem responsible stop", "gambling"), *_compounds("gambling", "addiction help commission"),
)
