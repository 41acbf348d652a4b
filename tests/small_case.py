"""A small hand-made case: two snapshots of three aircraft each and a six-record registry.

The aircraft, callsigns, owners and registrations are made up for the tests.
"""

import datetime as dt

SNAPSHOT_BODIES = [
    '{"time":1704067200,"states":[["00a1b2","AAA101  ","Spain",1704067195,1704067199,-3.7,40.4,10000,false,'
    '200,90,0,null,10100,"0123",false,0],["4e1234","        ","Spain",null,1704067190,null,null,null,true,0,'
    'null,null,null,null,null,false,0],["abc003",null,"Chile",1704067198,1704067199,null,-33.4,-15.5,null,100,'
    '180,-2.5,null,20,"7000",false,0]]}',
    '{"time":1704070800,"states":[["00a1b2","AAA101  ","Spain",1704070795,1704070799,2.3,48.8,11000,false,300,'
    '45,1.5,[1,2],11100,"0123",false,0],["fff999","","Chile",1704070790,1704070799,180,90,0,false,null,0,0,null,'
    '5,null,true,0],[null,"ZZZ9    ",null,1704070790,1704070799,10,10,500,false,50,10,0,null,510,"1200",false,0]]}',
]

REGISTRY_LINES = [
    "icao24,registration,ManufacturerName,model,typecode,operator, Owner ,built,engines,modes,adsb,acars,Line Number#",
    '00a1b2,EC-AAA,Maker A,M-100,M100,Op 1,"Owner ""One"", SA",2001-05-01,2 x turbofan,false,false,false,',
    "00a1b2,EC-DUP,Maker A,M-999,M999,Op 2,Owner Two,1998,2,false,false,false,",
    "4e1234,EC-BBB,Maker B,M-200,M200,Op 1,,junk,,false,false,false,",
    "abc003,CC-CCC,,,,,,,,false,false,false,",
    ",XX-NUL,Maker C,M-300,M300,,,,,false,false,false,",
    "ddd004,N-DDD,Maker B,M-200,M200,,,2010-01-01,1,false,false,false,",
]


def landed_files(spark, bodies=None):
    bodies = SNAPSHOT_BODIES if bodies is None else bodies
    rows = [
        (i + 1, "test-feed", f"landing/test-feed/{i + 1}.json", dt.datetime(2024, 1, 1, i, 5, 0), body)
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, "payload_id bigint, feed string, file_name string, "
                                       "landed_at timestamp_ntz, body string")


def registry_records(spark, lines=None, file_name="aircraft-db/2024-01-01/shard-000.csv"):
    lines = REGISTRY_LINES if lines is None else lines
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, record string")
