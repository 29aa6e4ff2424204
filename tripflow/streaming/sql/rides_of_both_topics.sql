SELECT * FROM ${delimited_rides} WHERE topic IN ('rides_green', 'rides_fhv')
