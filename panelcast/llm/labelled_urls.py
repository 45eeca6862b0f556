"""A small table of labelled URLs to train the URL filter from.

All addresses are invented and lie on reserved example domains.  Blocked ones
stand for adult, gambling, pill, advertising, spam, piracy and fraud sites.
"""

BLOCKED = """
adult-videos.example.com/en/37 adultchat.example.org/rooms xxx-movies.example.net/en/56/ xxxclips.example.com/new
sexcams.example.org/de/113.html nude-photos.example.com/gallery porn-tube.example.net/en/208?page=2 porno.example.org/free/9
escort-girls.example.com/fr/341#top erotic-stories.example.org/read/4 onlineporn.example.net/es/512 adult.example.net/18plus
casino-royal.example.com/en/721.html bigcasino.example.org/bonus vegas-casino.example.net/de/968/ poker-online.example.com/table/7
slots-jackpot.example.net/en/1253 sportsbet.example.com/odds bets-today.example.org/en/1576/ free-betting.example.net/tips
lottery-winner.example.com/de/1937.html roulette-win.example.org/start betting.example.com/en/2336?page=2 winbig.example.net/jackpot
pills-online.example.com/fr/2773#top cheap-viagra.example.net/buy pharmacy-discount.example.org/es/3248 diet-pills.example.com/offer
cheap-meds.example.org/en/3761.html buy-steroids.example.net/shop miracle-pills.example.net/de/4312/ cheapdrugs.example.com/cheap
ads-server.example.com/en/4901 adserver.example.net/click clicktrack.example.org/en/5528/ tracking-ads.example.com/t/99
popup-ads.example.net/de/6193.html tracker.example.com/collect ad-track.example.org/en/6896?page=2 banner-ads.example.org/serve
spam-links.example.com/fr/7637#top spamsites.example.org/all seo-spam.example.net/es/8416 best-spam.example.org/feed linkfarm.example.org/en/9233.html spamblog.example.com/auto
content-farm.example.net/de/10088/ free-followers.example.org/get doorway-farm.example.com/en/10981 spam.example.org/mail
warez-download.example.com/en/11912/ cracked-games.example.net/keygen torrent-movies.example.org/de/12881.html serial-crack.example.com/free
replica-watches.example.net/en/13888?page=2 payday-loans.example.com/apply quick-loan.example.org/fr/14933#top phishing-login.example.net/verify
adult-dating.example.org/es/16016 hotsex.example.com/tonight sexshop.example.net/en/17137.html nude-cams.example.org/live
casino-bonus.example.com/de/18296/ onlinecasino.example.net/play slots-free.example.org/en/19493 bets-live.example.com/odds free-poker.example.net/en/20728/
viagra-pills.example.org/order cheap-pharmacy.example.com/de/22001.html pills-shop.example.org/cheap meds-discount.example.net/en/23312?page=2
ads-click.example.org/banner adtracker.example.com/fr/24661#top track-clicks.example.net/ads spam-mailer.example.com/es/26048 linkspam.example.net/farm
free-torrents.example.org/en/27473.html warez-cracks.example.net/serial cheap-replica.example.com/de/28936/ fast-loans.example.net/cash
malware-host.example.com/en/30437 free-iphone.example.org/winner fake-bank.example.net/en/31976/ get-rich-fast.example.com/join
""".split()

ALLOWED = """
news.example.com/world/2021 www.city-library.example.org/books university.example.org/research/physics museum.example.net/visit
www.weather.example.com/today blog.gardening.example.net/tomatoes recipes.example.com/soup/lentil www.cooking.example.org/bread
history.example.org/articles/442 encyclopedia.example.net/wiki/rivers dictionary.example.com/word/lantern poems.example.org/autumn
www.school.example.net/lessons/5 science.example.com/biology/cells maths.example.org/algebra travel.example.net/norway/fjords
docs.software.example.com/install forum.python.example.org/thread/91 www.opensource.example.net/projects code.example.com/tutorial
healthcare.example.org/advice/sleep hospital.example.net/contact www.government.example.com/forms parliament.example.org/debates
m.newspaper.example.net/economy magazine.example.com/culture/theatre www.radio.example.org/programmes music.example.net/classical
www.railway.example.com/timetable airport.example.org/arrivals maps.example.net/hiking/trails cycling.example.com/routes/12
football.example.org/results/2019 www.chess.example.net/openings athletics.example.com/records swimming.example.org/club
birds.example.net/species/wren www.astronomy.example.com/planets ocean.example.org/tides geology.example.net/rocks/granite
blog.family.example.com/holiday m.village.example.org/market www.orchards.example.net/seasons carpentry.example.com/joints
www.letters.example.org/1912 archive.example.net/photos/bridges translation.example.com/en/17 languages.example.org/fr/204
www.thehouse.example.com/en/3001 blog.northern.example.net/de/552.html m.together.example.org/es/71 others.example.com/en/9310
www.bakery.example.com/en/12 blog.lighthouse.example.net/es/4004 m.printing.example.org/de/95.html orchestra.example.com/fr/8
www.thesis.example.org/en/31/ observatory.example.net/en/7711 blog.weaving.example.com/es/63 m.river.example.com/en/20118 www.hills.example.org/fr/5
pottery.example.org/en/908#top bookshop.example.com/novels www.flowershop.example.org/roses workshop.example.net/wood www.harbour.example.net/de/3307/ blog.teaching.example.org/en/15 then.example.com/en/46001 m.within.example.net/fr/22
www.reading.example.com/es/7120 listening.example.org/de/41 blog.stone.example.net/en/6 www.shore.example.com/de/118 m.winter.example.org/en/87231
a.example.com/ h.example.org/x b.example.net/1 www.example.com/index.html www.example.org/about example.net/en/ example.com/de/
theatre.example.net/en/88?page=2 www.station.example.com/fr/610 blog.motion.example.org/en/4417 nation.example.net/es/905.html
weather.example.org/de/77#top www.institution.example.com/en/1288 m.thing.example.net/en/650 blog.another.example.com/de/31
tradition.example.org/en/2002 www.hearing.example.net/fr/48 education.example.com/en/740 blog.threshold.example.org/es/190
""".split()
