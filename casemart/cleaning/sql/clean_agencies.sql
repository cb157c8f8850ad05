SELECT * FROM listed_value_maps WHERE field IN ('referral_agency', 'signpost_agency')
