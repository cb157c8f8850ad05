SELECT fy, staff_site, count(*) AS total_actions, count(referral_agency) AS total_referrals,
    count(signpost_agency) AS total_signposts, count(referral_agency) / count(*) AS referral_rate,
    count(signpost_agency) / count(*) AS signpost_rate
FROM dated_facts
GROUP BY ALL
